"""Every query that has DuckDB reference SQL beside its code returns the same rows."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pytest

from bidlens.plans import cleaning, evaluation, export, reports, training
from tests.compare import same_rows
from tests.conftest import data_root

SQL_DIR = Path(__file__).resolve().parents[1] / "bidlens" / "plans"
TABLES = ("train_impressions", "train_json_lines", "score_impressions", "export_rows", "scoring_weights")
PLANS = (cleaning, export, reports, training, evaluation)


def _query(name: str):
    for module in PLANS:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


def _duckdb_rows(sql: str, folder: Path) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder / (t + '.parquet')}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
FOLDERS = tuple(os.environ.get("BIDLENS_TEST_FOLDERS", "sf0.001,odd").split(","))


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, folder):
    path = data_root() / folder
    df = _query(name)(spark, str(path))
    columns, expected = _duckdb_rows((SQL_DIR / f"{name}.sql").read_text(), path)
    assert df.columns == columns
    ok, why = same_rows([tuple(r) for r in df.collect()], expected)
    assert ok, why
