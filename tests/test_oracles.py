"""Queries against plain-SQL statements of the same results, run in DuckDB over the same tables."""

import pytest

from oracle import assert_same, duck
from tickframe.plans import catalog, futures, ingest, options
from tickframe.plans import sql

KEYS = {
    "enrich_futures": ["file_id", "seq"],
    "daily_volume": ["file_id", "symbol"],
    "active_symbols": ["file_id", "symbol"],
    "lead_contracts": ["file_id", "product"],
    "liquid_contracts": ["file_id", "symbol"],
    "dedup_ticks": ["file_id", "seq"],
    "day_start": ["file_id"],
    "price_series": ["file_id", "symbol", "t"],
    "sessions": ["file_id", "session"],
    "session_panel": ["file_id", "session", "symbol", "t"],
    "training_past": ["file_id", "session", "t", "product"],
    "training_now": ["file_id", "session", "t", "product"],
    "jump_ticks": ["file_id", "seq"],
    "jump_counts": ["file_id", "symbol"],
    "spread_profile": ["file_id", "product"],
    "tick_store_quality": ["file_id"],
    "option_store_quality": ["file_id"],
    "eligible_landing_files": ["file_id"],
    "pending_files": ["file_id"],
    "stored_days": ["store", "source_date"],
    "store_status": ["file_id", "store"],
    "option_front_ticks": ["file_id", "seq"],
    "option_forward": ["file_id", "seq"],
    "option_strikes": ["file_id", "strike"],
    "option_volume_by_strike": ["file_id", "expiry", "strike", "kind"],
    "front_contract_rolls": ["product", "source_date"],
    "tick_store_slice": ["file_id", "seq"],
    "daily_contract_summary": ["file_id", "symbol"],
    "minute_bars": ["market", "file_id", "symbol", "bar_start"],
    "session_vwap": ["file_id", "session", "symbol"],
    "continuous_futures": ["product", "source_date"],
}
MODULES = (futures, catalog, options, ingest)


def query(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def test_every_statement_has_a_key():
    assert set(sql.available()) == set(KEYS)


@pytest.mark.parametrize("name", sorted(KEYS))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    got = query(name)(spark, root)
    want = duck(root, sql.statement(name))
    assert_same(got, want, KEYS[name])
