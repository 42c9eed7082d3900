"""Explicit schemas for the feeds, fact tables and dimensions. Schemas are never inferred."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


BOOKING_CSV_SCHEMA = columns(
    booking_id=STRING,
    listing_id=STRING,
    guest_id=STRING,
    booking_date=TIMESTAMP,
    check_in_time=TIMESTAMP,
    check_out_time=TIMESTAMP,
    no_of_guests=INT,
    price=DOUBLE,
)
PAYMENT_CSV_SCHEMA = columns(
    payment_id=STRING, booking_id=STRING, amount=DOUBLE, payment_method=STRING
)
REVIEW_CSV_SCHEMA = columns(
    review_id=STRING,
    listing_id=STRING,
    guest_id=STRING,
    review_text=STRING,
    rating=DOUBLE,
)

RAW_RECORD_SCHEMA = columns(record_no=BIGINT, file_name=STRING, record_text=STRING)


@dataclass(frozen=True)
class Fact:
    """A warehouse fact table whose columns map to the feed's columns by position.

    Columns are NOT NULL unless listed in ``optional``. Columns in ``filled`` get a default value on load.
    """

    table: str
    schema: StructType
    optional: tuple[str, ...] = ()
    filled: tuple[str, ...] = ()


BOOKING_FACT = Fact(
    "Booking",
    columns(
        bookingId=STRING,
        listingId=STRING,
        guestId=STRING,
        bookingDate=TIMESTAMP,
        checkInTime=TIMESTAMP,
        checkOutTime=TIMESTAMP,
        noOfGuests=BIGINT,
        price=DOUBLE,
    ),
)
PAYMENT_FACT = Fact(
    "Payments",
    columns(paymentId=STRING, bookingId=STRING, amount=DOUBLE, paymentMethod=STRING),
)
REVIEW_FACT = Fact(
    "Reviews",
    columns(
        reviewId=STRING,
        listingId=STRING,
        guestId=STRING,
        reviewText=STRING,
        rating=DOUBLE,
    ),
    optional=("guestId", "reviewText"),
    filled=("reviewText", "rating"),
)


@dataclass(frozen=True)
class Dimension:
    """A dimension keyed by its first column, with its warehouse table and column names."""

    name: str
    schema: StructType
    warehouse_table: str
    warehouse_columns: tuple[str, ...]

    @property
    def key(self) -> str:
        return self.schema.names[0]

    @property
    def row_schema(self) -> StructType:
        """The schema prefixed with ``row_no``, a row's position across the dimension's files (higher is newer)."""
        return StructType([StructField("row_no", BIGINT), *self.schema])


LISTINGS = Dimension(
    "listings",
    columns(
        listing_id=STRING,
        host_id=STRING,
        neighborhood=STRING,
        property_type_id=STRING,
        city_id=STRING,
        country_id=STRING,
        number_of_bedrooms=BIGINT,
        number_of_bathrooms=DOUBLE,
        review_rating_average=DOUBLE,
    ),
    "Listings",
    (
        "listingId",
        "hostId",
        "neighborhood",
        "propertyTypeId",
        "cityId",
        "countryId",
        "numberOfBedrooms",
        "numberOfBathrooms",
        "reviewRatingAverage",
    ),
)
GUESTS = Dimension(
    "guests",
    columns(
        guest_id=STRING, guest_name=STRING, email=STRING, country=STRING, joined_on=DATE
    ),
    "Guests",
    ("guestId", "name", "email", "country", "joinedOn"),
)
PROPERTY_TYPES = Dimension(
    "property_types",
    columns(property_type_id=STRING, property_type_name=STRING),
    "PropertyTypes",
    ("propertyTypeId", "name"),
)
CITIES = Dimension(
    "cities", columns(city_id=STRING, city_name=STRING), "Cities", ("cityId", "name")
)
COUNTRIES = Dimension(
    "countries",
    columns(country_id=STRING, country_name=STRING),
    "Countries",
    ("countryId", "name"),
)
CALENDAR_DAYS = Dimension(
    "calendar_days",
    columns(calendar_date=DATE, day_name=STRING, month_name=STRING, year_no=BIGINT),
    "Time",
    ("date", "dayOfWeek", "month", "year"),
)
LOCATIONS = Dimension(
    "locations",
    columns(location_id=STRING, latitude=DOUBLE, longitude=DOUBLE),
    "Location",
    ("locationId", "latitude", "longitude"),
)

DIMENSIONS = (
    LISTINGS,
    GUESTS,
    PROPERTY_TYPES,
    CITIES,
    COUNTRIES,
    CALENDAR_DAYS,
    LOCATIONS,
)
