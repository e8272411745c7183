"""Row-wise operators of the cleaning job: projections, filters, casts and flags."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigtable.functions import dates, numbers, text
from gigtable.plans.preset import CLEAN_COLUMNS, CLEAN_NAMES, KEPT_FIELDS, SITE, CityBox, ListingSite


def trim_fields(df: DataFrame, fields: Sequence[str] = KEPT_FIELDS, keep: Sequence[str] = ()) -> DataFrame:
    """Keep ``fields`` with surrounding U+0020 spaces removed, plus ``keep`` columns untouched."""
    return df.select(*[F.trim(F.col(c)).alias(c) for c in fields], *keep)


def exclude_values(df: DataFrame, column: str, lowered_values: Iterable[str]) -> DataFrame:
    """Drop rows whose lower-cased ``column`` is one of ``lowered_values``; NULLs are dropped too."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~F.lower(c).isin(list(lowered_values)))


def drop_umbrella_rows(df: DataFrame, site: ListingSite = SITE) -> DataFrame:
    """Remove the festival's own umbrella listings and records without a title."""
    return exclude_values(df, "name", site.umbrella_names)


def bbox_filter(df: DataFrame, box: CityBox, lat: str = "Latitude", lon: str = "Longitude",
                keep_nulls: bool = False) -> DataFrame:
    """Keep rows whose coordinates lie in ``box``, bounds included. Rows with a NULL coordinate
    are dropped unless ``keep_nulls``."""
    inside = F.col(lat).between(box.lat_low, box.lat_high) & F.col(lon).between(box.lon_low, box.lon_high)
    if keep_nulls:
        inside = inside | F.col(lat).isNull() | F.col(lon).isNull()
    return df.where(inside)


def clean_row_hash(seed: int) -> Column:
    """64 bits of hash of a whole clean row; it takes in which values are NULL and where each array ends."""
    sizes = [F.size(n) for n, kind in CLEAN_COLUMNS if kind.startswith("array")]
    return F.xxhash64(F.lit(seed), *CLEAN_NAMES, F.array(*[F.isnull(c) for c in CLEAN_NAMES]), *sizes)


def mutual_fill(a: Column, b: Column) -> tuple[Column, Column]:
    """Each missing value takes the other's; both read the values before filling."""
    return F.coalesce(a, b), F.coalesce(b, a)


def with_row_features(df: DataFrame, site: ListingSite = SITE) -> DataFrame:
    """All per-row clean columns of a trimmed, filtered raw frame (everything but VenueName).

    The 12 raw fields come out as ``raw_<field>``: Spark resolves names case-insensitively, so
    the raw ``address`` and the clean ``Address`` could not both keep their names. Output adds
    EventName, dates and times, duration, Edition, LocationLabel, Address (label), coordinates,
    capacity, prices, tags, names and flags.
    """
    df = df.withColumnsRenamed({c: f"raw_{c}" for c in KEPT_FIELDS})

    def raw(c: str) -> Column:
        return F.col(f"raw_{c}")

    start_d, end_d = dates.date_part(raw("start_date")), dates.date_part(raw("end_date"))
    start_t, end_t = dates.time_part(raw("start_date")), dates.time_part(raw("end_date"))
    # the extracted amounts are staged as columns so each regex runs once per row
    staged = df.withColumns({
        "_presale": numbers.labelled_amount(raw("price"), site.presale_label, site.free_text),
        "_door": numbers.labelled_amount(raw("price"), site.door_label, site.free_text),
    })
    presale, door = mutual_fill(F.col("_presale"), F.col("_door"))
    staged = staged.withColumns({
        "EventName": text.normalize_title(raw("name"), text.title_patterns(site.festival_tag)),
        "StartDate": start_d, "StartTime": start_t, "EndDate": end_d, "EndTime": end_t,
        "LocationLabel": text.normalize_label(raw("location")),
        "Address": text.normalize_label(raw("address")),
        "Latitude": numbers.plain_double(raw("latitude")),
        "Longitude": numbers.plain_double(raw("longitude")),
        "Capacity": numbers.plain_int(raw("capacity")),
        "PricePresale": numbers.comma_decimal(presale),
        "PriceDoor": numbers.comma_decimal(door),
        "Genre": text.tokenize_tags(raw("genre")),
        "Lineup": text.tokenize_names(raw("lineup")),
        "IsSoldOut": text.contains_flag(raw("state"), site.sold_out_word),
        "IsCancelled": text.contains_flag(raw("state"), site.cancelled_word),
    })
    return staged.withColumns({
        "EventDurationMin": dates.duration_minutes(
            F.col("StartDate"), F.col("StartTime"), F.col("EndDate"), F.col("EndTime")),
        "Edition": dates.edition_year(F.col("StartDate")),
    }).drop("_presale", "_door")
