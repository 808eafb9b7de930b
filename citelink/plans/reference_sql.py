"""Reference SQL of the jobs, for checking them against an independent engine.

Each file in plans/sql/ and streaming/sql/ whose first line is '-- with: a, b' is the SQL of the job of
the same name; it reads the input tables papers, citations, labeled_pairs and
candidate_pairs, and uses the named common table expressions, which are the
other files of the folder. The SQL is written for DuckDB, states what each job
returns without using any of its code, and is meant for tests on small data.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIRS = [Path(__file__).with_name("sql"), Path(__file__).parent.parent / "streaming" / "sql"]
_HEADER = "-- with:"


def _file(name: str) -> Path:
    for folder in SQL_DIRS:
        if (folder / f"{name}.sql").exists():
            return folder / f"{name}.sql"
    raise KeyError(name)


def _text(name: str) -> str:
    return _file(name).read_text()


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def job_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for folder in SQL_DIRS for p in folder.glob("*.sql") if p.read_text().startswith(_HEADER))


def reference_sql(name: str) -> str:
    """The complete SQL statement of one job, with its common table expressions."""
    text = _text(name)
    header = text.splitlines()[0]
    if not header.startswith(_HEADER):
        raise KeyError(f"{name} is a fragment, not a job")
    fragments = [f.strip() for f in header[len(_HEADER):].split(",") if f.strip()]
    body = _strip_comments(text)
    if not fragments:
        return body
    ctes = ",\n".join(_strip_comments(_text(f)) for f in fragments)
    joiner = "\n" if not body.startswith(",") else ""
    return f"WITH {ctes}{joiner}{body}"
