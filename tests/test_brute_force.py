"""Jobs without reference SQL, checked against plain-Python versions of
their rules over whole tables (the shipped folders and the odd-rows copy)."""

from __future__ import annotations

import collections
import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq
import pytest

from signalyard.operators import lookups as T
from signalyard.plans import documents, feed, ingest, lookups, quality
from signalyard.plans import prices as price_jobs
from tests.helpers import duck, rows_of, same


def _rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def _number(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def _instant(v):
    if not isinstance(v, str):
        return None
    try:
        d = dt.datetime.fromisoformat(v)
    except ValueError:
        return None
    return d.astimezone(dt.timezone.utc).replace(tzinfo=None) if d.tzinfo else d


def _tick(payload: str):
    """(ticker, price, fields) of a countable tick payload, else None."""
    try:
        obj = json.loads(payload)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    ticker, price = obj.get("ticker"), _number(obj.get("price"))
    if not isinstance(ticker, str) or ticker == "" or price is None:
        return None
    return ticker, price, obj


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root) -> str:
    return f"{data_root}/{request.param}"


def test_decode_ticks_equals_json_rules(spark, folder):
    want = {}
    for r in _rows(folder, "tick_messages"):
        parsed = _tick(r["payload"])
        if parsed is None:
            continue
        ticker, price, obj = parsed
        source, rnd = obj.get("source"), obj.get("round")
        want[r["msg_id"]] = (
            ticker, price, _number(obj.get("prev_price")), _number(obj.get("change_pct")),
            _instant(obj.get("timestamp")), source if isinstance(source, str) else None,
            rnd if isinstance(rnd, int) and not isinstance(rnd, bool) else None)
    got = {r["msg_id"]: (r["ticker"], r["price"], r["prev_price"], r["change_pct"], r["tick_ts"],
                         r["source"], r["round"])
           for r in ingest.decode_ticks(spark, folder).collect()}
    assert got == want


def _tick_anomalies(folder: str) -> list[tuple]:
    """(ticker, price, z, mean, severity, tick_ts, source) by a per-ticker loop."""
    by_ticker = collections.defaultdict(list)
    seen = set()
    for r in sorted(_rows(folder, "tick_messages"), key=lambda r: r["msg_id"]):
        parsed = _tick(r["payload"])
        if parsed is None or r["payload"] in seen:
            continue
        seen.add(r["payload"])
        ticker, price, obj = parsed
        source = obj.get("source")
        by_ticker[ticker].append((_instant(obj.get("timestamp")), price, r["msg_id"],
                                  source if isinstance(source, str) else "SIMULATED"))
    out = []
    for ticker, ticks in by_ticker.items():
        ticks.sort(key=lambda t: (t[0] is not None, t[0] or dt.datetime.min, t[1], t[2]))
        for i, (ts, price, _, source) in enumerate(ticks):
            if i < 4:
                continue
            window = [t[1] for t in ticks[max(0, i - 19):i + 1]]
            mean = sum(window) / len(window)
            sd = math.sqrt(sum((v - mean) ** 2 for v in window) / len(window))
            z = 0.0 if max(window) == min(window) else (price - mean) / sd
            if abs(z) > 2:
                out.append((ticker, price, z, mean, "HIGH" if abs(z) > 3 else "MEDIUM", ts, source))
    return out


_LABEL = re.compile(r"^(REVENUE|GUIDANCE|RISK|TONE|CONTEXT)\s*:\s*(.*)$", re.I | re.S)


def _parse_response(text: str | None) -> tuple:
    fields = dict.fromkeys(("revenue", "guidance", "risk", "tone", "context"))
    current = None
    for line in (text or "").splitlines():
        line = line.strip()
        m = _LABEL.match(line)
        if m:
            current = m.group(1).lower()
            fields[current] = m.group(2).strip()
        elif line and current:
            fields[current] += " " + line
    tone = fields["tone"]
    if tone:
        fields["tone"] = tone.split()[0].lower().strip(".,")
    return tuple(fields.values())


def test_parse_summaries_equals_a_line_loop(spark, folder):
    want = {r["response_id"]: (r["accession_number"], *_parse_response(r["response_text"]))
            for r in _rows(folder, "summary_responses")}
    got = {r[0]: tuple(r[1:]) for r in documents.parse_summaries(spark, folder).collect()}
    assert got == want


def _object(payload: str):
    try:
        obj = json.loads(payload)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _naive(ts: dt.datetime) -> dt.datetime:
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def test_encoded_quotes_parse_back_to_the_prices_table(spark, folder):
    table = ingest.quote_ingest_upsert(spark, folder).collect()
    want = {(f"{r['ticker']}:{r['date'].isoformat()}",
             json.dumps({"ticker": r["ticker"], "date": r["date"].isoformat(),
                         "open": r["open_price"], "high": r["high_price"], "low": r["low_price"],
                         "close": r["close_price"], "volume": r["volume"], "source": r["source"],
                         "query_id": r["query_id"]}, sort_keys=True))
            for r in table}
    got = {(r["key"], json.dumps(json.loads(r["value"]), sort_keys=True))
           for r in ingest.encode_quote_messages(spark, folder).collect()}
    assert got == want and got


def _summaries(folder: str) -> list[tuple]:
    """Summary rows: the latest response per filing, parsed, joined to the
    filing's metadata."""
    latest = {}
    for r in _rows(folder, "summary_responses"):
        order = (r["responded_at"], r["response_id"])
        if r["accession_number"] not in latest or order > latest[r["accession_number"]][0]:
            latest[r["accession_number"]] = (order, r)
    meta = collections.defaultdict(set)
    for f in _rows(folder, "filings"):
        meta[f["accession_number"]].add((f["ticker"], f["form_type"], f["filing_date"]))
    out = []
    for acc, (_, r) in latest.items():
        revenue, guidance, risk, tone, context = _parse_response(r["response_text"])
        for ticker, form, filed in meta.get(acc, ()):
            out.append((acc, ticker, form, filed, revenue, guidance, risk, (tone or "")[:32],
                        context, r["model"]))
    return out


def _narratives(folder: str) -> list[tuple]:
    newest = {}
    for row in _summaries(folder):
        acc, ticker, form, filed = row[:4]
        order = (filed is not None, filed or dt.date.min, acc)
        if (ticker, form) not in newest or order > newest[(ticker, form)][0]:
            newest[(ticker, form)] = (order, row)
    return [row for _, row in newest.values()]


def _same_rows(got: list, want: list) -> None:
    got, want = rows_of(got), rows_of(want)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(same(a, b) for a, b in zip(g, w)), (g, w)


def test_filing_summary_ingest_equals_a_response_loop(spark, folder):
    got = [tuple(r) for r in ingest.filing_summary_ingest(spark, folder).collect()]
    _same_rows(got, _summaries(folder))


def test_latest_narratives_and_tones_equal_a_loop(spark, folder):
    narratives = _narratives(folder)
    want = [(r[1], r[2], r[0], r[3], r[7], r[4], r[5], r[6]) for r in narratives]
    _same_rows([tuple(r) for r in lookups.latest_narratives(spark, folder).collect()], want)
    tones = collections.Counter(r[7].upper() for r in narratives)
    _same_rows([tuple(r) for r in lookups.tone_breakdown(spark, folder).collect()],
               list(tones.items()))


# Filing salience by upper-cased tone; any other tone scores 0.5.
_TONE_SCORE = {"NEGATIVE": 2.5, "CAUTIOUS": 1.5, "POSITIVE": 1.0}


def _feed_numbers(folder: str) -> list[tuple]:
    """(date, signal_type, entity, magnitude, salience_score) of every feed
    row: the price and macro types by their SQL, filings by the loop."""
    con = duck(folder)
    rows = [tuple(r) for sql in (feed.PRICE_SIGNAL_ROWS_SQL, feed.MACRO_SIGNAL_ROWS_SQL)
            for r in con.execute(sql).fetchall()]
    rows += [(r[3], "SEC_FILING", r[1], None, _TONE_SCORE.get(r[7].upper(), 0.5))
             for r in _narratives(folder) if r[3] is not None]
    return rows


def _count(con, sql: str) -> int:
    return con.execute(sql).fetchone()[0]


def test_quality_checks_and_gate_equal_direct_counts(spark, folder):
    con = duck(folder)
    rows = _feed_numbers(folder)
    not_null = {("daily_quotes", c): _count(con, f"SELECT count(*) FROM daily_quotes WHERE {c} IS NULL")
                for c in ("ticker", "date", "source")}
    # Feed dates, types and entities are never NULL; summaries are always written.
    not_null.update({("signal_feed", c): 0 for c in ("date", "signal_type", "entity", "summary")})
    got = {(r["relation"], r["column_name"]): (r["nulls"], r["passed"])
           for r in quality.check_not_null(spark, folder).collect()}
    assert got == {k: (n, n == 0) for k, n in not_null.items()}

    rsi = f"({price_jobs.RSI_14_SQL})"
    accepted = {
        "rsi_14.rsi_state": _count(con, f"SELECT count(*) FROM {rsi} WHERE rsi_state IS NULL "
                                        "OR rsi_state NOT IN ('OVERBOUGHT', 'OVERSOLD', 'NEUTRAL')"),
        "ma_crossover.crossover_event": _count(
            con, f"SELECT count(*) FROM ({price_jobs.MA_CROSSOVER_SQL}) WHERE crossover_event "
                 "NOT IN ('GOLDEN_CROSS', 'DEATH_CROSS')"),
        "drawdown.drawdown_state": _count(
            con, f"SELECT count(*) FROM ({price_jobs.DRAWDOWN_SQL}) WHERE drawdown_state "
                 "NOT IN ('BEAR', 'CORRECTION')"),
        "signal_feed.signal_type": sum(r[1] not in {
            "STOCK_ANOMALY", "FED_RATE_CHANGE", "CPI_CHANGE", "SEC_FILING", "RSI_EXTREME",
            "MA_CROSSOVER", "DRAWDOWN", "SECTOR_ROTATION", "YIELD_CURVE", "GDP_CONTRACTION",
            "SENTIMENT_SHIFT"} for r in rows),
    }
    got = {r["check_name"]: r["violations"]
           for r in quality.check_accepted_values(spark, folder).collect()}
    assert got == accepted
    ranges = {
        "rsi_in_range": _count(con, f"SELECT count(*) FROM {rsi} WHERE rsi_14 < 0 OR rsi_14 > 100"),
        "salience_non_negative": sum(r[4] is not None and r[4] < 0 for r in rows),
    }
    got = {r["check_name"]: r["violations"] for r in quality.check_range(spark, folder).collect()}
    assert got == ranges

    repeated = [r[0] + "." + r[1] for r in con.execute(quality.CHECK_UNIQUE_SQL).fetchall()]
    failed = {f"{rel}.{col}": n > 0 for (rel, col), n in not_null.items()}
    failed.update({name: n > 0 for name, n in {**accepted, **ranges}.items()})
    failed.update({key: True for key in repeated})
    gate = quality.quality_gate(spark, folder).collect()
    assert {r["check_id"]: r["failed"] for r in gate} == failed
    assert {r["gate_open"] for r in gate} == {not any(failed.values())}
