"""Site-specific settings of the festival listing job, kept in one place.

Everything else in the package takes these values as arguments, so another festival or
listing site needs only another ``ListingSite``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StringType, StructField, StructType

# The 14 raw fields a detail page yields, in the order of the raw CSV store.
RAW_FIELDS = [
    "name", "start_date", "end_date", "location", "address", "locality", "country",
    "latitude", "longitude", "capacity", "price", "genre", "lineup", "state",
]
RAW_SCHEMA = StructType([StructField(n, StringType(), True) for n in RAW_FIELDS])

# The 12 raw fields the cleaning job keeps (locality and country are dropped).
KEPT_FIELDS = [
    "name", "start_date", "end_date", "location", "address", "latitude", "longitude",
    "capacity", "price", "genre", "lineup", "state",
]

# The clean event table, in column order, with its types.
CLEAN_COLUMNS = [
    ("Edition", "int"), ("EventName", "string"), ("StartDate", "date"), ("StartTime", "string"),
    ("EndDate", "date"), ("EndTime", "string"), ("EventDurationMin", "double"),
    ("VenueName", "string"), ("Address", "string"), ("Latitude", "double"), ("Longitude", "double"),
    ("PricePresale", "decimal(4,2)"), ("PriceDoor", "decimal(4,2)"), ("Capacity", "int"),
    ("Genre", "array<string>"), ("Lineup", "array<string>"), ("IsSoldOut", "boolean"),
    ("IsCancelled", "boolean"),
]
CLEAN_NAMES = [n for n, _ in CLEAN_COLUMNS]


@dataclass(frozen=True)
class CityBox:
    """Bounding box of the festival city, bounds included."""

    lat_low: float = 52.28
    lat_high: float = 52.50
    lon_low: float = 4.63
    lon_high: float = 5.08


@dataclass(frozen=True)
class ListingSite:
    """Values that tie the jobs to one festival and one agenda site."""

    # Tag the site puts in front of (or behind) festival event titles.
    festival_tag: str = "NHF"
    # Lower-cased titles of the festival's own umbrella listings, which are not events.
    umbrella_names: tuple[str, ...] = ("night harbour festival", "night harbour festivals")
    # Origin prefixed to relative event links.
    origin: str = "https://agenda.example.org"
    # Path of a festival year's first agenda page.
    agenda_path: str = "/agenda/{year}?page=1"
    # Zone of the festival's local times.
    time_zone: str = "Europe/Brussels"
    # Agenda anchors that point at events: their exact class attribute and href prefix.
    link_class: str = "list-group-item agendaitem"
    link_prefix: str = "/party.p"
    # Labels in the free price text and the text meaning a free event.
    presale_label: str = "Presale"
    door_label: str = "Door"
    free_text: str = "Free entrance"
    # Keywords in the free state text.
    sold_out_word: str = "SOLD OUT"
    cancelled_word: str = "CANCELLED"
    city: CityBox = field(default_factory=CityBox)


SITE = ListingSite()


def _event_page_spec():
    """Selectors of the agenda site's event detail page (schema.org microdata in div#eventinfo)."""
    from gigtable.operators.html import Field, PageSpec, Step

    def find(tag, nth=0, **attrs):
        return Step(tag, tuple(attrs.items()), nth)

    return PageSpec(
        scope=find(None, id="eventinfo"),
        fields=(
            Field("name", (find("div", **{"class": "titlewithnav"}),)),
            Field("start_date", (find("meta", itemprop="startDate"),), attr="content"),
            Field("end_date", (find("meta", itemprop="endDate"),), attr="content"),
            Field("location", (find("div", itemprop="location"), find("span", itemprop="name"))),
            Field("address", (find("span", itemprop="streetAddress"),)),
            Field("locality", (find("span", itemprop="addressLocality"),)),
            Field("country", (find("span", itemprop="addressRegion"),)),
            Field("latitude", (find("meta", itemprop="latitude"),), attr="content"),
            Field("longitude", (find("meta", itemprop="longitude"),), attr="content"),
            Field("capacity", (find("div", 1, **{"class": "table-partydetail"}),
                               find("div", **{"class": "value-partydetail"})), digits_only=True),
            Field("price", (find("div", itemprop="offers"),)),
            Field("genre", (find("div", **{"class": "label-partydetail", "title": "Genre indication"}),
                            Step("div", (("class", "value-partydetail"),), kind="next"))),
            Field("lineup", (find("div", **{"class": "lineup-partydetail"}), find("div"))),
            Field("state", (find("span", **{"class": "red smallfont"}),)),
        ),
    )


EVENT_PAGE = _event_page_spec()
