"""Energy accounting per segment: road load, motor demand, battery charge and voltage, the 500 W power cap and
the ledger in which the cap and the lead pack's charge feed each other.

The ledger recurrence, in seq order along a ride (``c`` current, ``s`` state of charge of the lead pack ``L``)::

    c = raw_current;  if raw_power > 500 and speed > 0:  c = min(c, 500 / (ocv_L(s_L) - c * r_L + 0.1))
    s = max(0, s - max(c, 0) * delta_t / 3600 / capacity)           for every pack, from s0

Usage is never negative, so ``s`` equals ``max(0, s0 - A / capacity)`` with ``A`` the running sum of
``max(c, 0) * delta_t / 3600``. Only capped rows make ``c`` depend on earlier rows, through ``A``. The ledger solves
that by fixed-point iteration: every pass recomputes ``c`` from the previous pass's running sum. After ``k`` passes
at least the first ``k`` capped rows of a sequence are exact, and in practice the error shrinks by orders of
magnitude per pass, because the pack voltage varies slowly with charge. Sequences whose last two passes differ keep
iterating until they agree, so the result is exact for every ride, not only on average.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions.params import PackBook
from pedalflow.operators.ordered import CHUNK, SEQ, chunk_window, with_chunk
from pedalflow.session import cut_lineage

# Vehicle and environment constants: drag coefficient, frontal area (m^2), air density (kg/m^3), gravity (m/s^2).
CW, AREA, RHO, G = 0.9, 0.625, 1.225, 9.81
# The standard load scenario: total mass (kg) and rolling resistance.
STANDARD_MASS, STANDARD_CR = 80.0, 0.004
# Drive train: wheel diameter (inch), motor constant (Nm/A), inch in metres, power limit (W).
WHEEL_INCH, MOTOR_CONSTANT, INCH_M, MAX_POWER = 27.0, 1.5, 0.0254, 500.0
# Packs of the standard ledger: the lead pack feeds the power cap.
LEAD_PACK, SECOND_PACK = "lipo", "nmc"

# Window passes in the first round of the ledger solver; when a chunk has not settled within a round, the next round
# runs twice as many, up to the maximum. Every pass settles at least one more capped row of every sequence and every round
# at least one more chunk offset, so the loop ends; the round limit only guards against a broken input.
FIRST_ROUND_PASSES = 5
MAX_PASSES_PER_ROUND = 64
ROUND_LIMIT = 10_000
TOLERANCE_AH = 1e-12

# What the ledger needs of every row, beside the sequence's keys and seq.
DEMAND_COLUMNS = ["delta_t", "raw_power", "raw_current", "speed", "_first", "_lead_pack"]


def _lit(x) -> Column:
    return x if isinstance(x, Column) else F.lit(float(x))


def road_load(df: DataFrame, total_mass=STANDARD_MASS, cr=STANDARD_CR, cw=CW, area=AREA, rho=RHO) -> DataFrame:
    """Drag, grade, inertia and rolling force per segment and the propulsive ``force`` (never negative).

    Needs moving, speed, acceleration, slope_angle and effective_wind. Not-moving rows get 0 in all five columns; a
    moving row with null slope gets null grade and rolling force and force 0. The mass, the rolling resistance, the drag
    coefficient, the frontal area and the air density are numbers or columns (for scenarios and each ride's own load)."""
    m, crr = _lit(total_mass), _lit(cr)
    moving = F.col("moving")
    v_rel = F.greatest(F.lit(0.0), F.col("speed") + F.col("effective_wind"))
    drag = _lit(0.5 * rho * cw * area) * v_rel * v_rel
    grade = m * F.lit(G) * F.sin("slope_angle")
    inertia = m * F.col("acceleration")
    rolling = crr * m * F.lit(G) * F.cos("slope_angle")
    zero = F.lit(0.0)
    total = drag + grade + inertia + rolling
    return df.withColumns({
        "drag": F.when(moving, drag).otherwise(zero),
        "grade_force": F.when(moving, grade).otherwise(zero),
        "inertia": F.when(moving, inertia).otherwise(zero),
        "rolling": F.when(moving, rolling).otherwise(zero),
        "force": F.when(moving & total.isNotNull(), F.greatest(zero, total)).otherwise(zero),
    })


def drive_demand(df: DataFrame, wheel_inch=WHEEL_INCH, motor_constant=MOTOR_CONSTANT) -> DataFrame:
    """Uncapped ``raw_power`` (W), wheel ``torque`` (Nm) and ``raw_current`` (A) from force and speed.

    A literal motor constant at or below 0 is rejected; a column of constants must be validated by the caller."""
    if not isinstance(motor_constant, Column) and float(motor_constant) <= 0:
        raise ValueError("motor constant must be greater than 0")
    k = _lit(motor_constant)
    torque = F.col("force") * _lit(wheel_inch) * F.lit(INCH_M / 2)
    return df.withColumns({
        "raw_power": F.col("force") * F.col("speed"),
        "torque": torque,
    }).withColumn("raw_current", F.greatest(F.lit(0.0), F.col("torque") / k))


def capped_current(raw_power: Column, speed: Column, raw_current: Column, ocv: Column, r_pack: Column) -> Column:
    """Current after the 500 W cap, from the lead pack's open-circuit voltage before this segment.

    Where raw power exceeds 500 W at positive speed, the current becomes ``min(raw, 500 / (ocv - raw * r + 0.1))``;
    a zero divisor keeps the raw current and a negative one gives a negative current."""
    div = ocv - raw_current * r_pack + F.lit(0.1)
    cut = F.when(div == 0, raw_current).otherwise(F.least(raw_current, F.try_divide(F.lit(MAX_POWER), div)))
    return F.when((raw_power > MAX_POWER) & (speed > 0), cut).otherwise(raw_current)


def usage_ah(current: Column, first: Column) -> Column:
    """Amp-hours drawn on a segment; the first row of a sequence has no segment and draws nothing."""
    return F.when(first, F.lit(0.0)).otherwise(F.greatest(current, F.lit(0.0)) * F.col("delta_t") / F.lit(3600.0))


def uncapped_charge(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``_a``: running amp-hours at the uncapped current up to this row, and ``_a_before`` up to the previous."""
    from pedalflow.operators.ordered import scan
    u = usage_ah(F.col("raw_current"), F.col("_first"))
    return scan(df, keys, sums={"_a": u}, sums_before={"_a_before": u})


def _pass(df: DataFrame, keys: Sequence[str], book: PackBook, final: bool) -> DataFrame:
    """One fixed-point pass: the current of every turning point from the previous pass's running charge.

    Needs the lead pack's parameters ``_s0``, ``_cap``, ``_r`` and ``_chem`` on every row."""
    prior = chunk_window(keys).rowsBetween(Window.unboundedPreceding, -1)
    a_before = F.col("_off") + F.col("_free") + F.coalesce(F.sum("_u").over(prior), F.lit(0.0))
    # Three projections per pass: the window and the lead pack's charge before the row, its voltage (a curve over
    # that column), then the current and usage. Each DataFrame call re-analyses the growing plan, so fewer is faster.
    d = df.withColumn("_s_prev", F.greatest(F.lit(0.0), F.col("_s0") - a_before / F.col("_cap")))
    d = d.withColumn("_ocv_prev", book.ocv("_chem", "_s_prev"))
    c = capped_current(F.col("raw_power"), F.col("speed"), F.col("raw_current"), F.col("_ocv_prev"), F.col("_r"))
    u = usage_ah(c, F.col("_first"))
    out = [F.col(x) for x in df.columns if x not in ("_u", "_u_prev")]
    out += [F.col("_u").alias("_u_prev"), u.alias("_u")]
    if final:
        out.append(c.alias("_c"))
    return d.select(*out)


def _round_summary(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per chunk: its charge total and whether the last two passes agreed; per sequence: new chunk offsets and
    whether the whole sequence has settled."""
    per_chunk = df.groupBy(*keys, CHUNK).agg(
        (F.max("_free") + F.sum("_u")).alias("_tot"),
        F.max(F.abs(F.col("_u") - F.col("_u_prev"))).alias("_du"),
        F.first("_off").alias("_off_used"),
    )
    ws = Window.partitionBy(*keys).orderBy(CHUNK)
    new_off = F.coalesce(F.sum("_tot").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    per_chunk = per_chunk.withColumn("_new_off", new_off)
    ok = ((F.col("_du") <= F.lit(TOLERANCE_AH))
          & (F.abs(F.col("_new_off") - F.col("_off_used")) <= F.lit(TOLERANCE_AH) * (1 + F.abs("_new_off"))))
    settled = F.min(ok.cast("int")).over(Window.partitionBy(*keys)) == 1
    return per_chunk.select(*keys, CHUNK, "_new_off", "_du", settled.alias("_settled"))


def _settle(state: DataFrame, keys: Sequence[str], book: PackBook) -> DataFrame:
    """Per chunk the charge drawn before it (``_off``) and its turning points in order: their currents (``_currents``) and
    what they have drawn together so far (``_drawn``).

    Each round runs window passes per chunk with the chunk offsets fixed, then updates the offsets from a per-chunk
    summary; settled sequences leave the loop, and the rest continue from their current state with more passes per round,
    until every sequence has settled. Every round's state and summary are written to the checkpoint folder, so a lost
    executor recomputes at most one round."""
    done = []
    drawn = F.sum("_u").over(chunk_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    passes = FIRST_ROUND_PASSES
    for _ in range(ROUND_LIMIT):
        for _ in range(passes - 1):
            state = _pass(state, keys, book, final=False)
        state = cut_lineage(_pass(state, keys, book, final=True))
        summary = cut_lineage(_round_summary(state, keys))
        judged = state.join(summary.hint("shuffle_hash"), [*keys, CHUNK], "left")
        done.append(judged.filter(F.col("_settled")).select(*keys, CHUNK, SEQ, "_off", "_c", drawn.alias("_sum")))
        left = summary.filter(~F.col("_settled")).agg(F.count(F.lit(1)).alias("n"), F.max("_du").alias("du")).first()
        if left["n"] == 0:
            break
        state = (judged.filter(~F.col("_settled")).withColumn("_off", F.col("_new_off"))
                 .drop("_settled", "_new_off", "_du", "_c"))
        # More passes only where a chunk did not settle within the round; moved offsets alone need another round.
        passes = min(2 * passes, MAX_PASSES_PER_ROUND) if left["du"] > TOLERANCE_AH else FIRST_ROUND_PASSES
    else:
        raise RuntimeError(f"energy ledger did not settle in {ROUND_LIMIT} rounds")
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out.groupBy(*keys, CHUNK).agg(
        F.first("_off").alias("_off"), F.array_sort(F.collect_list(F.struct(SEQ, "_c", "_sum"))).alias("_solved")
    ).select(*keys, CHUNK, "_off", F.col("_solved._c").alias("_currents"), F.col("_solved._sum").alias("_drawn"))


def solve_ledger(df: DataFrame, keys: Sequence[str], packs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Exact capped current ``_c`` and running amp-hours ``_a`` (through this row) for every row.

    ``df`` holds keys, seq, delta_t, raw_power, raw_current, speed, ``_first`` and ``_lead_pack`` (a pack_id of
    ``packs``, which is the output of ``packs_with_curves``); ``carry`` columns pass through.

    Only capped rows depend on the charge before them; all others draw what they demand. So only the turning points of a
    sequence are stored and iterated: its capped rows, each with what the uncapped rows before it draw, and the last row
    of every chunk, which completes the chunk's total. Their currents and charges then go back to the rows as arrays, two
    per chunk, and the rows themselves are never stored.
    """
    book = PackBook.of(packs)
    base = [*keys, SEQ, CHUNK, *DEMAND_COLUMNS]
    rows = with_chunk(df).select(*base, *[c for c in carry if c not in base])
    capped = F.coalesce((F.col("raw_power") > MAX_POWER) & (F.col("speed") > 0), F.lit(False))
    w = chunk_window(keys)
    run, prior = (w.rowsBetween(Window.unboundedPreceding, end) for end in (Window.currentRow, -1))
    free = F.when(~capped, usage_ah(F.col("raw_current"), F.col("_first")))
    points = rows.select(*base).withColumns({
        "_free": F.coalesce(F.sum(free).over(prior), F.lit(0.0)), "_end": F.lead(SEQ).over(w).isNull()})
    points = book.with_params(points.filter(capped | F.col("_end")).drop("_end"), "_lead_pack", "_").drop("_lead_pack")
    solved = _settle(points.withColumns(
        {"_off": F.lit(0.0), "_u": usage_ah(F.col("raw_current"), F.col("_first"))}), keys, book)
    # Rows are spread by the first key and the chunk; with the arrays spread alike, only these few move.
    solved = cut_lineage(solved.repartition(keys[0], CHUNK))
    rows = rows.withColumns({"_nth": F.count_if(capped).over(run).cast("int") - 1,
                             "_free": F.coalesce(F.sum(free).over(run), F.lit(0.0))})
    rows = rows.join(solved.hint("shuffle_hash"), [*keys, CHUNK], "left").withColumns({
        "_c": F.when(capped, F.get("_currents", F.col("_nth"))).otherwise(F.col("raw_current")),
        "_a": F.col("_off") + F.col("_free") + F.coalesce(F.get("_drawn", F.col("_nth")), F.lit(0.0))})
    return rows.drop("_currents", "_drawn", "_nth", "_free", "_off", CHUNK)


def pack_state(a: Column, s0: Column, capacity: Column) -> Column:
    """State of charge after drawing ``a`` amp-hours from a pack starting at ``s0``."""
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), s0 - a / capacity))


def ledger_columns(df: DataFrame, packs: DataFrame, pack_keys: dict[str, str]) -> DataFrame:
    """Charge and voltage per pack from ``_c`` and ``_a``: ``soc_<name>`` and ``voltage_<name>`` for each
    ``name -> pack_key column`` in ``pack_keys``; an empty pack shows 0 V. ``motor_current`` is ``_c`` while any
    pack holds charge, else 0; ``power`` is the capped power."""
    book = PackBook.of(packs)
    out = df
    socs = []
    for name, key_col in pack_keys.items():
        p = f"_{name}_"
        out = book.with_params(out, key_col, p)
        soc = pack_state(F.col("_a"), F.col(f"{p}s0"), F.col(f"{p}cap"))
        out = out.withColumn(f"soc_{name}", soc)
        volt = book.ocv(f"{p}chem", f"soc_{name}") - F.col("_c") * F.col(f"{p}r")
        out = out.withColumn(f"voltage_{name}", F.when(F.col(f"soc_{name}") > 0, volt).otherwise(F.lit(0.0)))
        out = out.drop(f"{p}s0", f"{p}cap", f"{p}r", f"{p}chem")
        socs.append(F.col(f"soc_{name}") > 0)
    any_charge = socs[0]
    for s in socs[1:]:
        any_charge = any_charge | s
    return out.withColumns({
        "motor_current": F.when(any_charge, F.col("_c")).otherwise(F.lit(0.0)),
        "power": F.when(F.col("raw_power") > MAX_POWER, F.lit(MAX_POWER)).otherwise(F.col("raw_power")),
    })
