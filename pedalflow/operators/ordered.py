"""Ordered computations over sequences of rows (a ride, or a ride under one scenario) that stay parallel inside
a single sequence.

Rows are ordered by ``seq`` within the key columns. Instead of one window partition per sequence, which would put a
very long ride into a single task, every sequence is cut into chunks of consecutive ``seq`` values
(``_chunk = seq div chunk_rows``). Window functions run per ``(keys, _chunk)``. Whatever crosses a chunk boundary -
neighbouring rows, running sums, values carried forward, the sequence's first row - comes from a small per-chunk
summary table: one row per chunk, ordered per sequence by a window over that small table, and joined back on
``(keys, _chunk)``. The big side of that join is already hash-partitioned on the same key, so only the summary moves.
Sequences shorter than a chunk (almost all rides) form one chunk and the summary carries nothing. Where the rows say so
(``_split``), only sequences of several chunks are summarised.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEQ = "seq"
CHUNK = "_chunk"
SPLIT = "_split"  # true on the rows of sequences that may have more than one chunk
CHUNK_ROWS_KEY = "spark.pedalflow.chunkRows"
DEFAULT_CHUNK_ROWS = 1 << 16


def chunk_rows_of(df: DataFrame) -> int:
    """Rows per chunk: session setting ``spark.pedalflow.chunkRows``, else 65,536."""
    value = df.sparkSession.conf.get(CHUNK_ROWS_KEY, None)
    return int(value) if value else DEFAULT_CHUNK_ROWS


def with_chunk(df: DataFrame, chunk_rows: int | None = None) -> DataFrame:
    """Add the ``_chunk`` column (``seq div chunk_rows``) if it is missing."""
    if CHUNK in df.columns:
        return df
    n = chunk_rows or chunk_rows_of(df)
    return df.drop(SPLIT).withColumn(CHUNK, F.floor(F.col(SEQ) / F.lit(n)).cast("long"))


def chunk_window(keys: Sequence[str]):
    return Window.partitionBy(*keys, CHUNK).orderBy(SEQ)


def _join_summary(df: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Build side is the small summary; a hash join keeps the big side's partitioning and row order.
    return df.join(summary.hint("shuffle_hash"), [*keys, CHUNK], "left")


def crossing(df: DataFrame) -> DataFrame:
    """The rows of sequences that may have more than one chunk; all rows, where this is not known."""
    return df.filter(SPLIT) if SPLIT in df.columns else df


def neighbours(
    df: DataFrame,
    keys: Sequence[str],
    before: Mapping[str, int],
    after: Mapping[str, int] | None = None,
) -> DataFrame:
    """Attach values of neighbouring rows of the same sequence.

    For ``before = {"lat": 1}`` the result gains ``lat_p1``, the previous row's lat (by seq); for ``after =
    {"ele": 2}`` it gains ``ele_n1`` and ``ele_n2``. ``seq_p{d}`` / ``seq_n{d}`` are always added so that a caller
    can tell a missing neighbour from a null value. Neighbours in other chunks come from the chunk summary: the last
    rows of every chunk and the first rows of every chunk are the only rows any other chunk can need.
    """
    after = dict(after or {})
    before = dict(before)
    nb = max(before.values(), default=0)
    na = max(after.values(), default=0)
    if nb:
        before[SEQ] = max(before.get(SEQ, 0), nb)
    if na:
        after[SEQ] = max(after.get(SEQ, 0), na)
    df = with_chunk(df)
    w = chunk_window(keys)
    rn, cnt = F.col("_rn"), F.col("_cnt")
    inner = {}
    for c, b in before.items():
        for d in range(1, b + 1):
            inner[f"_lag_{c}_{d}"] = F.lag(c, d).over(w)
    for c, a in after.items():
        for d in range(1, a + 1):
            inner[f"_lead_{c}_{d}"] = F.lead(c, d).over(w)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = {"_rn": F.row_number().over(w), "_cnt": F.count(F.lit(1)).over(whole)}
    d1 = df.withColumns({**place, **inner})

    cols = sorted(set(before) | set(after))
    # A chunk's own first and last rows always take part: they receive what lies across the boundary.
    edges = crossing(df).withColumns(place).filter((rn <= F.lit(max(na, 1))) | (cnt - rn < F.lit(max(nb, 1))))
    cand = edges.select(*keys, CHUNK, SEQ, "_rn", "_cnt", *[c for c in cols if c != SEQ])
    wc = Window.partitionBy(*keys).orderBy(SEQ)
    halo_prev = [F.lag(c, d).over(wc).alias(f"_hp_{c}_{d}") for c, b in before.items() for d in range(1, b + 1)]
    halo_next = [F.lead(c, d).over(wc).alias(f"_hn_{c}_{d}") for c, a in after.items() for d in range(1, a + 1)]
    cand = cand.select(*keys, CHUNK, "_rn", "_cnt", *halo_prev, *halo_next)
    aggs = []
    if halo_prev:
        aggs.append(F.first(F.when(rn == 1, F.struct(*[f"_hp_{c}_{d}" for c, b in before.items()
                                                         for d in range(1, b + 1)])), ignorenulls=True).alias("_hp"))
    if halo_next:
        aggs.append(F.first(F.when(rn == cnt, F.struct(*[f"_hn_{c}_{d}" for c, a in after.items()
                                                           for d in range(1, a + 1)])), ignorenulls=True).alias("_hn"))
    if not aggs:
        return df
    summary = cand.groupBy(*keys, CHUNK).agg(*aggs)
    summary = summary.select(*keys, CHUNK, *[f"{s}.*" for s in ("_hp", "_hn") if s in summary.columns])
    joined = _join_summary(d1, summary, keys)

    out = {}
    for c, b in before.items():
        for d in range(1, b + 1):
            e = F.when(rn > d, F.col(f"_lag_{c}_{d}"))
            for k in range(1, d + 1):
                e = e.when(rn == k, F.col(f"_hp_{c}_{d - k + 1}"))
            out[f"{c}_p{d}"] = e
    for c, a in after.items():
        for d in range(1, a + 1):
            e = F.when(cnt - rn >= d, F.col(f"_lead_{c}_{d}"))
            for k in range(0, d):
                e = e.when(cnt - rn == k, F.col(f"_hn_{c}_{d - k}"))
            out[f"{c}_n{d}"] = e
    helper = [c for c in joined.columns if c.startswith(("_lag_", "_lead_", "_hp_", "_hn_"))] + ["_rn", "_cnt"]
    return joined.withColumns(out).drop(*helper)


def scan(
    df: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    sums_before: Mapping[str, Column] | None = None,
    carries: Mapping[str, tuple[Column, Column]] | None = None,
    carries_before: Mapping[str, tuple[Column, Column]] | None = None,
    firsts: Mapping[str, Column] | None = None,
    split: DataFrame | None = None,
) -> DataFrame:
    """Running aggregates along each sequence, in seq order.

    - ``sums[name] = expr``: sum of the non-null ``expr`` over rows up to and including this one (0.0 if none).
    - ``sums_before[name] = expr``: the same over rows strictly before this one.
    - ``carries[name] = (flag, value)``: ``value`` on the latest row up to this one where ``flag`` is true, as a
      struct ``name.v`` so that a null value is carried as null; the struct is null if no such row exists.
    - ``carries_before``: the same over rows strictly before this one.
    - ``firsts[name] = expr``: ``expr`` on the sequence's first row.

    ``split`` may hold the rows of ``df`` whose sequences have several chunks, if they are cheaper to get than from ``df``.
    """
    sums, sums_before = dict(sums or {}), dict(sums_before or {})
    carries, carries_before = dict(carries or {}), dict(carries_before or {})
    firsts = dict(firsts or {})
    df = with_chunk(df)
    w = chunk_window(keys)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prior = w.rowsBetween(Window.unboundedPreceding, -1)

    inner = {}
    for name, e in sums.items():
        inner[f"_in_{name}"] = F.sum(e).over(run)
    for name, e in sums_before.items():
        inner[f"_in_{name}"] = F.sum(e).over(prior)
    for name, (flag, v) in carries.items():
        inner[f"_in_{name}"] = F.last(F.when(flag, F.struct(v.alias("v"))), ignorenulls=True).over(run)
    for name, (flag, v) in carries_before.items():
        inner[f"_in_{name}"] = F.last(F.when(flag, F.struct(v.alias("v"))), ignorenulls=True).over(prior)
    if firsts:
        inner["_in_firstrow"] = F.first(F.struct(*[e.alias(n) for n, e in firsts.items()])).over(run)
    d1 = df.withColumns(inner)

    # One summary row per chunk: totals, the last flagged value and the first row.
    total_exprs = {**sums, **sums_before}
    carry_exprs = {**carries, **carries_before}
    aggs = [F.sum(e).alias(f"_tot_{n}") for n, e in total_exprs.items()]
    aggs += [F.max_by(F.struct(v.alias("v")), F.when(flag, F.col(SEQ))).alias(f"_last_{n}")
             for n, (flag, v) in carry_exprs.items()]
    if firsts:
        aggs.append(F.min_by(F.struct(*[e.alias(n) for n, e in firsts.items()]), F.col(SEQ)).alias("_firstrow"))
    summary = (crossing(df) if split is None else split).groupBy(*keys, CHUNK).agg(*aggs)
    ws = Window.partitionBy(*keys).orderBy(CHUNK)
    ws_prior = ws.rowsBetween(Window.unboundedPreceding, -1)
    ws_all = ws.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carried = {}
    for n in total_exprs:
        carried[f"_off_{n}"] = F.coalesce(F.sum(f"_tot_{n}").over(ws_prior), F.lit(0.0))
    for n in carry_exprs:
        carried[f"_cin_{n}"] = F.last(f"_last_{n}", ignorenulls=True).over(ws_prior)
    if firsts:
        carried["_firstrow"] = F.first("_firstrow").over(ws_all)
    summary = summary.select(*keys, CHUNK, *[e.alias(n) for n, e in carried.items()])
    joined = _join_summary(d1, summary, keys)

    out = {}
    for n in total_exprs:
        out[n] = (F.coalesce(F.col(f"_off_{n}"), F.lit(0.0)) + F.coalesce(F.col(f"_in_{n}"), F.lit(0.0))).cast("double")
    for n in carry_exprs:
        out[n] = F.coalesce(F.col(f"_in_{n}"), F.col(f"_cin_{n}"))
    for n in firsts:
        out[n] = F.coalesce("_firstrow", "_in_firstrow")[n]
    helper = [c for c in joined.columns if c.startswith(("_in_", "_off_", "_cin_"))]
    if firsts:
        helper.append("_firstrow")
    return joined.withColumns(out).drop(*helper)


def per_sequence(df: DataFrame, keys: Sequence[str], table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Attach per-sequence values from ``table`` (one row per key) to every row of ``df``.

    The values travel through the chunk list of ``df``, so the rows themselves are not shuffled by ``keys`` alone.
    """
    df = with_chunk(df)
    chunks = df.select(*keys, CHUNK).distinct()
    values = chunks.join(table.select(*keys, *columns), list(keys), "left")
    return _join_summary(df, values, keys)


def sequence_stats(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Aggregate per sequence; the map-side partial aggregation keeps a long sequence from landing whole in one task."""
    return df.groupBy(*keys).agg(*aggs)
