"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

Each language has a reference text sampled from labelled documents. A document is greedily parsed
into the longest phrases that occur in a reference. Encoding a phrase costs ``log2`` of the reference
length in bits, which normalizes for reference size, and the language with the lowest total cost is
predicted. Text is lowercased first, and runs of non-letters are collapsed to single spaces.

Text that is null or has no letters is labelled ``und`` with score 0, as is all text if there are no
references. Ties are broken alphabetically. Every row, including duplicates, is classified using its
full text and no other column. Null ids are preserved. Empty input produces empty output.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wingbeat.llm import characters
from wingbeat.llm.rows import sampling_score, sample_passage
from wingbeat.llm.suffix_automaton import CrossParser
from wingbeat.llm.tasks import apply_text_udf, get_worker_model
from wingbeat.operators.ordering import top_k_per_group

References = Mapping[str, bytes]

UNDETERMINED = "und"
MAX_LANGUAGES = 256
# Text in a known language scores about 0.5; text in an unknown language scores close to 0.
DEFAULT_MIN_SCORE = 0.1
_BLOCK_CHARS = 1 << 21


def learn_references(
    labelled_docs: DataFrame, max_passages: int = 128, passage_chars: int = 512
) -> References:
    """Sample a reference per language from rows with ``doc_id``, ``text`` and a non-null ``lang``.

    The sample is limited to one passage of ``passage_chars`` from each of ``max_passages`` documents
    per language. With the defaults, each language uses about 15 MB per Python worker.
    """
    known_lang_docs = labelled_docs.select("doc_id", "text", "lang").filter(
        F.col("lang") != UNDETERMINED
    )
    sample_fraction = (
        8 * max_passages / F.greatest(F.approx_count_distinct("doc_id"), F.lit(1))
    )
    docs_with_letters = known_lang_docs.filter(F.col("text").rlike(r"\p{L}"))
    fractions = (
        docs_with_letters.groupBy("lang")
        .agg(sample_fraction)
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(fractions) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    if not fractions:
        return {}

    fraction_by_lang = F.create_map(
        *(F.lit(value) for row in fractions for value in row)
    )
    sampled = (
        docs_with_letters.filter(sampling_score() < fraction_by_lang[F.col("lang")])
        .withColumn("text", F.regexp_replace("text", r"[^\p{L}\p{M}]+", " "))
        .select("lang", sampling_score().alias("draw"), sample_passage(passage_chars))
    )
    passages = defaultdict(set)
    for row in top_k_per_group(
        sampled, ["lang"], ["draw", "text"], max_passages
    ).collect():
        passages[row.lang].add(row.text)
    return {
        lang: b"".join(
            _encode_lowercase_words(block)[0].tobytes()
            for block in characters.iter_blocks(sorted(texts))
        )
        for lang, texts in sorted(passages.items())
    }


def identify_languages(docs: DataFrame, references: References) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte`` for each row.

    ``score`` (0 to 1) is the fraction of bits the predicted language saves relative to the mean of
    the others. Using the mean distinguishes a mix of two known languages from an unknown language.
    """
    return docs.select(
        "doc_id", _build_prediction_column(docs, references).alias("verdict")
    ).select("doc_id", "verdict.*")


def filter_by_language(
    docs: DataFrame,
    references: References,
    languages: Collection[str] | None = None,
    min_score: float = DEFAULT_MIN_SCORE,
) -> DataFrame:
    """Keep rows predicted to be in ``languages``, which defaults to all reference languages.

    Rows scoring below ``min_score`` are dropped. If ``references`` is empty, no prediction is
    possible and ``docs`` is returned unchanged.
    """
    if not references:
        return docs
    prediction = _build_prediction_column(docs, references)
    allowed_languages = list(references if languages is None else languages)
    return docs.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _build_prediction_column(docs: DataFrame, references: References) -> Column:
    broadcast_references = docs.sparkSession.sparkContext.broadcast(
        tuple(sorted(references.items()))
    )
    return apply_text_udf(
        docs.sparkSession,
        F.col("text"),
        lambda texts: _classify_texts(texts, broadcast_references.value),
        "struct<lang_pred: string, score: double, bits_per_byte: double>",
    )


def _classify_texts(
    texts: Sequence[str], references: tuple[tuple[str, bytes], ...]
) -> list[tuple]:
    undetermined = (UNDETERMINED, 0.0, None)
    if not references:
        return [undetermined] * len(texts)
    parsers = get_worker_model(_get_cached_parsers, references)
    phrase_counts = np.zeros((len(texts), len(references)))
    n_bytes = np.zeros(len(texts))
    has_letter = np.zeros(len(texts), bool)
    for block in characters.iter_blocks(texts, _BLOCK_CHARS):
        data, starts, sizes = _encode_lowercase_words(block)
        counts = [parser.count_phrases(data, starts, sizes) for parser in parsers]
        np.add.at(phrase_counts, block.owners, np.column_stack(counts))
        np.add.at(n_bytes, block.owners, sizes)
        char_flags = np.bitwise_or.reduceat(block.kinds, block.starts)
        has_letter[block.owners[char_flags & characters.LETTER > 0]] = True

    bits_per_phrase = np.log2([len(reference) + 1 for _, reference in references])
    bits = phrase_counts * bits_per_phrase
    best_indices = bits.argmin(axis=1)
    # Cap the cost at the raw 8 bits per byte, which is also the baseline if there is one language.
    sorted_bits = np.minimum(np.sort(bits, axis=1), 8 * n_bytes[:, None])
    baselines = sorted_bits[:, 1:].mean(axis=1) if len(references) > 1 else 8 * n_bytes
    text_stats = zip(
        best_indices,
        sorted_bits[:, 0],
        np.maximum(baselines, sorted_bits[:, 0]),
        n_bytes,
        has_letter,
    )
    return [
        (
            (references[best_index][0], 1 - best_bits / baseline, best_bits / size)
            if is_classifiable
            else undetermined
        )
        for best_index, best_bits, baseline, size, is_classifiable in text_stats
    ]


def _get_cached_parsers(references: tuple[tuple[str, bytes], ...]) -> list[CrossParser]:
    """Build the parsers, cached per worker because their tables are 200x the reference size."""
    return [CrossParser(reference) for _, reference in references]


def _encode_lowercase_words(
    block: characters.TextBlock,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return lowercased, space-terminated words as UTF-8, with each passage's offset and length."""
    is_letter = block.kinds & (characters.LETTER | characters.MARK) > 0
    code_points = np.where(
        is_letter, characters.lower_table()[block.points], ord(" ")
    ).astype("<u4")
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    n_kept = np.add.reduceat(keep_mask, block.starts, dtype=np.int64)
    null_terminated = np.insert(code_points[keep_mask], np.cumsum(n_kept), 0)
    data = np.frombuffer(
        null_terminated.tobytes().decode("utf-32-le").encode(), np.uint8
    )
    ends = np.flatnonzero(data == 0)
    starts = np.append(0, ends[:-1] + 1)
    return data, starts, ends - starts
