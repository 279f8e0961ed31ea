"""Small parameter tables (packs, voltage curves, scenarios): size-checked broadcasts and curve interpolation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Parameter tables above this many rows are joined with a regular shuffle join instead of a broadcast.
BROADCAST_ROW_LIMIT = 100_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged (a shuffle join)."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def curve_arrays(curves: DataFrame) -> DataFrame:
    """One row per chemistry with its curve as two arrays sorted by soc: ``socs`` and ``ocvs``."""
    pts = curves.select("chemistry", "soc", "ocv").distinct()
    return (pts.groupBy("chemistry")
            .agg(F.array_sort(F.collect_list(F.struct("soc", "ocv"))).alias("_pts"))
            .select("chemistry", F.col("_pts.soc").alias("socs"), F.col("_pts.ocv").alias("ocvs")))


def packs_with_curves(packs: DataFrame, curves: DataFrame) -> DataFrame:
    """Pack parameters with derived capacity, start charge and resistance, and the chemistry's curve arrays.

    ``capacity`` = capacity_ah * cells_parallel (amp-hours of the whole pack); ``s0`` = initial_soc limited to
    [0, 1]; ``r_pack`` = r_cell * cells_series / cells_parallel (ohm).
    """
    return (packs.join(checked_broadcast(curve_arrays(curves)), "chemistry", "left")
            .select("pack_id", "chemistry",
                    (F.col("capacity_ah") * F.col("cells_parallel")).alias("capacity"),
                    F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("initial_soc"))).alias("s0"),
                    (F.col("r_cell") * F.col("cells_series") / F.col("cells_parallel")).alias("r_pack"),
                    "socs", "ocvs"))


def interpolate(x: Column, xs: Column, ys: Column) -> Column:
    """Piecewise-linear interpolation of the curve (xs, ys) at x, xs ascending; end values outside its range."""
    n = F.size(xs)
    k = F.size(F.filter(xs, lambda s: s <= x))
    x_lo, y_lo = F.element_at(xs, k), F.element_at(ys, k)
    x_hi, y_hi = F.element_at(xs, k + 1), F.element_at(ys, k + 1)
    inner = y_lo + (x - x_lo) * ((y_hi - y_lo) / (x_hi - x_lo))
    return (F.when(x.isNull() | xs.isNull(), F.lit(None).cast("double"))
            .when(k == 0, F.element_at(ys, 1))
            .when(k >= n, F.element_at(ys, n))
            .otherwise(inner))


# Pack catalogues up to this many rows are written into query plans as literal expressions.
PACK_LITERAL_LIMIT = 1000


def sql_double(v: float) -> str:
    """A SQL double literal with exactly the value ``v``."""
    r = repr(float(v))
    if r in ("nan", "inf", "-inf"):
        return f"CAST('{r}' AS DOUBLE)"
    return f"({r}D)" if r.startswith("-") else f"{r}D"


def sql_string(v: str) -> str:
    """A SQL string literal."""
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_column(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def curve_sql(x: str, xs: list[float], ys: list[float]) -> str:
    """SQL for piecewise-linear interpolation through the points (xs ascending) at the SQL expression ``x``: one CASE
    chain of literals, end values outside the range."""
    if not xs:
        return "CAST(NULL AS DOUBLE)"
    parts = [f"CASE WHEN {x} IS NULL THEN CAST(NULL AS DOUBLE) WHEN {x} < {sql_double(xs[0])} THEN {sql_double(ys[0])}"]
    for i in range(len(xs) - 1):
        slope = (ys[i + 1] - ys[i]) / (xs[i + 1] - xs[i])
        parts.append(f"WHEN {x} < {sql_double(xs[i + 1])} THEN "
                     f"{sql_double(ys[i])} + ({x} - {sql_double(xs[i])}) * {sql_double(slope)}")
    parts.append(f"ELSE {sql_double(ys[-1])} END")
    return " ".join(parts)


def interpolate_points(x: str, xs: list[float], ys: list[float]) -> Column:
    """Piecewise-linear interpolation through the points (xs ascending) at column ``x``, as one CASE chain of
    literals; end values outside the range. Gives the same numbers as ``interpolate`` and stays inside generated
    code; the expression is written as SQL text, which is one call however long the curve is."""
    return F.expr(curve_sql(sql_column(x), xs, ys))


class PackBook:
    """Pack parameters and voltage curves (``packs_with_curves`` rows) as column expressions.

    The catalogue is read once, after a size check, and every lookup becomes a CASE with literal values, so the ledger's
    repeated passes need no join and no array functions. Parameters are looked up by pack id; a catalogue of more than
    ``limit`` packs is joined instead. Curves are looked up by chemistry, of which there are few. All lookups take column names: callers put the pack id and
    the charge into columns first, so that each curve segment refers to a column instead of repeating an expression.
    """

    @classmethod
    def of(cls, packs: "DataFrame | PackBook") -> "PackBook":
        """``packs`` itself if it is already a book, else a book of the ``packs_with_curves`` rows."""
        return packs if isinstance(packs, PackBook) else cls(packs)

    def __init__(self, packs: DataFrame, limit: int = PACK_LITERAL_LIMIT):
        rows = packs.limit(limit + 1).collect()
        self.table = packs if len(rows) > limit else None
        if self.table is not None:
            rows = packs.dropDuplicates(["chemistry"]).collect()
        self.rows = {r["pack_id"]: r.asDict() for r in rows}
        self.curves = {r["chemistry"]: (list(r["socs"] or []), list(r["ocvs"] or []))
                       for r in rows if r["chemistry"] is not None}

    @staticmethod
    def _case(key: str, cases: dict, value, null_type: str) -> Column:
        branches = " ".join(f"WHEN {sql_column(key)} = {sql_string(k)} THEN {value(item)}" for k, item in cases.items())
        return F.expr(f"CASE {branches} ELSE CAST(NULL AS {null_type}) END" if branches
                      else f"CAST(NULL AS {null_type})")

    def param(self, pack: str, name: str) -> Column:
        """One numeric parameter (s0, capacity, r_pack) of the pack named in column ``pack``; null if unknown."""
        return self._case(pack, self.rows, lambda r: "CAST(NULL AS DOUBLE)" if r[name] is None
                          else sql_double(r[name]), "DOUBLE")

    def chemistry(self, pack: str) -> Column:
        """Chemistry of the pack named in column ``pack``; null for unknown packs."""
        return self._case(pack, self.rows, lambda r: "CAST(NULL AS STRING)" if r["chemistry"] is None
                          else sql_string(r["chemistry"]), "STRING")

    def ocv(self, chemistry: str, soc: str) -> Column:
        """Open-circuit voltage at the charge in column ``soc`` of a pack whose chemistry is in column
        ``chemistry``; null without a curve."""
        return self._case(chemistry, self.curves, lambda c: f"({curve_sql(sql_column(soc), c[0], c[1])})", "DOUBLE")

    def with_params(self, df: DataFrame, pack: str, prefix: str) -> DataFrame:
        """Add ``<prefix>s0``, ``<prefix>cap``, ``<prefix>r`` and ``<prefix>chem`` for the pack named in column
        ``pack``."""
        if self.table is not None:
            values = self.table.select(F.col("pack_id").alias(pack), F.col("s0").alias(f"{prefix}s0"),
                                       F.col("capacity").alias(f"{prefix}cap"), F.col("r_pack").alias(f"{prefix}r"),
                                       F.col("chemistry").alias(f"{prefix}chem"))
            return df.join(checked_broadcast(values), pack, "left")
        return df.withColumns({
            f"{prefix}s0": self.param(pack, "s0"), f"{prefix}cap": self.param(pack, "capacity"),
            f"{prefix}r": self.param(pack, "r_pack"), f"{prefix}chem": self.chemistry(pack)})
