"""Region settings: the parameters of the sliding-window workload.

A region is a latitude/longitude box with its grid and window settings.  The
defaults are those of the monitored coastal fault belt: latitude 32 to 42,
longitude -125 to -114, 0.5-degree cells with at least 3 events, completeness
magnitude 2.0, large events from magnitude 6.0, 90-day windows every 7 days
and a 30-day label horizon.
"""

from __future__ import annotations

import dataclasses
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame

DAY_US = 86_400_000_000
# log10(e), the numerator of the maximum-likelihood b-value.
LOG10_E = 0.4342944819032518
# Least number of complete magnitudes for a b-value.
MIN_B_VALUE_EVENTS = 5
# Least number of events in a trailing window before it is scored.
MIN_SCORING_EVENTS = 3
# Largest settings table collected to the driver.
MAX_REGIONS = 10_000


@dataclass(frozen=True)
class RegionSettings:
    region_id: int = 1
    lat_min: float = 32.0
    lat_max: float = 42.0
    lon_min: float = -125.0
    lon_max: float = -114.0
    cell_deg: float = 0.5
    min_cell_events: int = 3
    m_min: float = 2.0
    target_magnitude: float = 6.0
    window_days: int = 90
    step_days: int = 7
    horizon_days: int = 30

    @property
    def window_us(self) -> int:
        return self.window_days * DAY_US

    @property
    def step_us(self) -> int:
        return self.step_days * DAY_US

    @property
    def horizon_us(self) -> int:
        return self.horizon_days * DAY_US

    @property
    def n_lat(self) -> int:
        return int(round((self.lat_max - self.lat_min) / self.cell_deg))

    @property
    def n_lon(self) -> int:
        return int(round((self.lon_max - self.lon_min) / self.cell_deg))

    def with_cells(self, cell_deg: float, min_cell_events: int) -> "RegionSettings":
        return dataclasses.replace(
            self, cell_deg=cell_deg, min_cell_events=min_cell_events
        )

    def to_json(self) -> str:
        return json.dumps(dataclasses.asdict(self), sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "RegionSettings":
        return RegionSettings(**json.loads(text))


DEFAULT_REGION = RegionSettings()
COARSE_REGION = DEFAULT_REGION.with_cells(1.0, 5)

_FIELDS = [f.name for f in dataclasses.fields(RegionSettings)]


def load_regions(regions: DataFrame) -> list[RegionSettings]:
    """Collect the region settings table, which is small by construction."""
    n = regions.count()
    if n > MAX_REGIONS:
        raise ValueError(f"settings table has {n} rows, more than {MAX_REGIONS}")
    rows = regions.select(*_FIELDS).orderBy("region_id").collect()
    out = []
    for r in rows:
        d = r.asDict()
        out.append(
            RegionSettings(
                region_id=int(d["region_id"]),
                lat_min=float(d["lat_min"]),
                lat_max=float(d["lat_max"]),
                lon_min=float(d["lon_min"]),
                lon_max=float(d["lon_max"]),
                cell_deg=float(d["cell_deg"]),
                min_cell_events=int(d["min_cell_events"]),
                m_min=float(d["m_min"]),
                target_magnitude=float(d["target_magnitude"]),
                window_days=int(d["window_days"]),
                step_days=int(d["step_days"]),
                horizon_days=int(d["horizon_days"]),
            )
        )
    return out


def region_by_id(regions: DataFrame, region_id: int) -> RegionSettings:
    for r in load_regions(regions):
        if r.region_id == region_id:
            return r
    raise KeyError(f"no region {region_id}")
