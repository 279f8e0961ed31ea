"""Row-by-row statement of the energy ledger recurrence, used as a brute-force check of the Spark ledger."""

import numpy as np
import pandas as pd


def pack_params(packs: pd.DataFrame, curves: pd.DataFrame, pack_id: str) -> dict:
    p = packs.set_index("pack_id").loc[pack_id]
    c = curves[curves.chemistry == p.chemistry].sort_values("soc")
    return dict(s0=min(1.0, max(0.0, p.initial_soc)), cap=p.capacity_ah * p.cells_parallel,
                r=p.r_cell * p.cells_series / p.cells_parallel, socs=c.soc.to_numpy(), ocvs=c.ocv.to_numpy())


def ledger(demand: pd.DataFrame, lead: dict, second: dict | None) -> pd.DataFrame:
    """demand: ride_id, seq, raw_power, raw_current, speed, delta_t. Returns one row per segment (first row
    dropped) with power, motor_current, soc_lead, soc_second, voltage_lead, voltage_second."""
    out = []
    packs = [lead] + ([second] if second else [])
    for ride, g in demand.sort_values(["ride_id", "seq"]).groupby("ride_id", sort=False):
        s = [p["s0"] for p in packs]
        for row in g.iloc[1:].itertuples(index=False):
            c, power = row.raw_current, row.raw_power
            if row.raw_power > 500:
                power = 500.0
                if row.speed > 0:
                    v = float(np.interp(s[0], lead["socs"], lead["ocvs"])) - c * lead["r"]
                    if v + 0.1 != 0:
                        c = min(c, 500.0 / (v + 0.1))
            for k, p in enumerate(packs):
                if s[k] > 0:
                    s[k] = max(0.0, min(1.0, s[k] - max(c, 0.0) * row.delta_t / 3600 / p["cap"]))
                else:
                    s[k] = 0.0
            volts = [float(np.interp(s[k], p["socs"], p["ocvs"])) - c * p["r"] if s[k] > 0 else 0.0
                     for k, p in enumerate(packs)]
            rec = dict(ride_id=ride, seq=row.seq, power=power,
                       motor_current=c if any(x > 0 for x in s) else 0.0,
                       soc_lead=s[0], voltage_lead=volts[0])
            if second:
                rec.update(soc_second=s[1], voltage_second=volts[1])
            out.append(rec)
    return pd.DataFrame(out)
