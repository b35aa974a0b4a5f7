"""End-to-end, rerunnable jobs that read directories or tables and write their results."""
