"""The star schema: a staging table, the arrivals fact table and five dimensions.

Names, types and lengths match what warehouse users query. The fact table references dimensions by natural key,
never by surrogate ``id``, so a dimension can be reloaded without rewriting the fact table.
"""

from landfall.warehouse.spec import ID, Field, TableSpec, text

MONTH_COLUMNS = ("i94yr", "i94mon")
RECORD_KEY = (*MONTH_COLUMNS, "cicid")
# When a record has multiple filings, the one that sorts highest on these columns is the current version.
FILING_ORDER = ("dtadfile", "depdate", "i94addr")

STAGING = TableSpec(
    name="staging_immigration",
    fields=(
        Field("cicid", "bigint", required=True),
        Field("i94yr", "int"),
        Field("i94mon", "int"),
        Field("i94cit", "int"),
        Field("i94res", "int"),
        text("i94port", 6, required=True),
        Field("arrdate", "int", required=True),
        Field("i94mode", "int"),
        text("i94addr", 60),
        Field("depdate", "int"),
        Field("i94bir", "int"),
        Field("i94visa", "int", required=True),
        Field("count", "int"),
        text("dtadfile", 20),
        text("visapost", 60),
        text("entdepa", 8),
        text("entdepd", 8),
        text("matflag", 8),
        Field("biryear", "int"),
        text("dtaddto", 8),
        text("gender", 1),
        text("airline", 8),
        Field("admnum", "bigint"),
        text("fltno", 8),
        text("visatype", 4),
        Field("start_time", "bigint", required=True),
    ),
)

FACT = TableSpec(
    name="immigration",
    fields=(Field(ID, "bigint", required=True), *STAGING.fields),
    primary_key=ID,
    first_id=1,
    natural_key=RECORD_KEY,
    checked_column="cicid",
    partitioned_by=MONTH_COLUMNS,
)

TIME = TableSpec(
    name="time",
    fields=(
        Field("start_time", "bigint", required=True),
        *(
            Field(part, "int", required=True)
            for part in ("day", "week", "month", "year", "weekday")
        ),
    ),
    primary_key="start_time",
    natural_key=("start_time",),
    checked_column="start_time",
)

AIRPORT = TableSpec(
    name="airportus",
    fields=(
        text("iata_code", 6, required=True),
        text("name", 255, required=True),
        text("type", 60, required=True),
        Field("elevation_ft", "double"),
        text("iso_country", 10, required=True),
        text("iso_region", 20, required=True),
        text("municipality", 120, required=True),
        text("gps_code", 60),
        text("local_code", 60),
        text("coordinates", 80, required=True),
    ),
    primary_key="iata_code",
    natural_key=("iata_code",),
    checked_column="iata_code",
)

POPULATION = TableSpec(
    name="population",
    fields=(
        Field(ID, "int", required=True),
        text("statecode", 255, required=True),
        text("city", 255, required=True),
        text("state", 255, required=True),
        Field("medianage", "double", required=True),
        Field("malepopulation", "bigint", required=True),
        Field("femalepopulation", "bigint", required=True),
        Field("totalpopulation", "bigint", required=True),
        Field("numberofveterans", "bigint"),
        Field("foreignborn", "bigint"),
        Field("averagehouseholdsize", "double"),
    ),
    primary_key=ID,
    first_id=0,
    natural_key=("statecode", "city"),
    checked_column="statecode",
)


def _lookup_table_spec(name: str, label: Field) -> TableSpec:
    code_field = Field("code", "int", required=True, written_as="[0-9]{1,9}")
    fields = (Field(ID, "int", required=True), code_field, label)
    return TableSpec(name, fields, primary_key=ID, first_id=0, natural_key=("code",))


COUNTRY = _lookup_table_spec("country", text("country", 255, required=True))
VISA = _lookup_table_spec("visa", text("description", 60, required=True))

SOURCED_DIMENSIONS = (AIRPORT, POPULATION, COUNTRY, VISA)
DIMENSIONS = (TIME, *SOURCED_DIMENSIONS)
TABLES = (STAGING, FACT, *DIMENSIONS)

# Not part of the star schema: one row per record rather than per filing. Its only constraint is a non-null key.
CURRENT_ARRIVALS = TableSpec(
    name="current_arrivals",
    fields=tuple(
        Field(field.name, field.type, required=field.name in RECORD_KEY)
        for field in STAGING.fields
    ),
    natural_key=RECORD_KEY,
    partitioned_by=MONTH_COLUMNS,
)

# Maps each foreign key of the fact table to the dimension and column it references.
FOREIGN_KEYS = {
    "i94cit": (COUNTRY, "code"),
    "i94res": (COUNTRY, "code"),
    "i94visa": (VISA, "code"),
    "i94port": (AIRPORT, "iata_code"),
    "i94addr": (POPULATION, "statecode"),
}

# Transport mode codes for i94mode, which has no dimension table.
AIR, SEA, LAND, NOT_REPORTED = 1, 2, 3, 9
MODE_LABELS = {AIR: "Air", SEA: "Sea", LAND: "Land", NOT_REPORTED: "Not reported"}

# Fallback code for destinations that are not in the state list.
OTHER_STATE = "99"
