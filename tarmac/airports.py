"""Record spec for the airport feed, used by default in every job."""

from pyspark.sql.types import DoubleType, LongType

from tarmac.spec import Field, Kind, RawField, RecordSpec

# The feed's field names, and the lookup table's columns with their types and length limits.
AIRPORTS = RecordSpec(
    key="airport_id",
    raw_fields=(
        RawField("Airport ID", "raw_id"),
        RawField("Name", "raw_name"),
        RawField("City", "raw_city"),
        RawField("Country", "raw_country"),
        RawField("IATA", "raw_iata"),
        RawField("ICAO", "raw_icao"),
        RawField("Latitude", "raw_latitude"),
        RawField("Longitude", "raw_longitude"),
        RawField("Altitude", "raw_altitude"),
        RawField("Timezone", "raw_timezone"),
        RawField("DST", "raw_dst"),
        RawField("Database Timezone", "raw_database_timezone"),
        RawField("Type", "raw_type"),
        RawField("Source", "raw_source"),
    ),
    fields=(
        Field(
            "airport_id", Kind.INT32, raw="raw_id", stored_as=LongType(), required=True
        ),
        Field("name", raw="raw_name", width=255, required=True, may_be_empty=False),
        Field("city", raw="raw_city", width=255),
        Field("country", raw="raw_country", width=255),
        Field("iata", raw="raw_iata", width=10),
        Field("icao", raw="raw_icao", width=10),
        Field("latitude", Kind.FLOAT32, raw="raw_latitude", stored_as=DoubleType()),
        Field("longitude", Kind.FLOAT32, raw="raw_longitude", stored_as=DoubleType()),
        Field("altitude", Kind.INT32, raw="raw_altitude"),
        Field("timezone", raw="raw_timezone", width=50),
        Field("dst", raw="raw_dst", width=10),
        Field("database_timezone_type", width=50),
        Field("source", raw="raw_source", width=255),
    ),
)
