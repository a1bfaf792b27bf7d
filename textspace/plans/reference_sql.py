"""Reference SQL for DuckDB: independent statements of what some queries return.

Each ``sql/<query>.sql`` file reads the input tables as views named after
them.  ``{index_ctes}`` stands for the shared analysis, weighting and scoring
steps of ``sql/_index_ctes.sql``; three more placeholders for the character classes
that the Spark expressions also use (``{punct}``, ``{digits}``, ``{space}``),
so both engines clean and split text with the same characters.
"""

from __future__ import annotations

from pathlib import Path

from textspace.functions.text import digit_class, punctuation_class, whitespace_body

SQL_DIR = Path(__file__).parent / "sql"


def render(template: str) -> str:
    """Fill the shared index steps and the character-class placeholders of a SQL template."""
    shared = (SQL_DIR / "_index_ctes.sql").read_text().rstrip()
    return (
        template.replace("{index_ctes}", shared)
        .replace("{punct}", punctuation_class())
        .replace("{digits}", digit_class())
        .replace("{space}", whitespace_body())
    )


def reference_sql() -> dict[str, str]:
    """``{query name: DuckDB SQL}`` for every ``.sql`` file in the ``sql`` folder."""
    if not SQL_DIR.is_dir():
        return {}
    return {
        p.stem: render(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")
    }
