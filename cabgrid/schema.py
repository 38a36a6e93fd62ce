"""The shapes of rides and ride messages."""

# The fields of a trip report with their types, in the order they have in a trip line.
RIDE_FIELDS = {
    "medallion": "string",
    "hack_license": "string",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "trip_time_in_secs": "int",
    "trip_distance": "double",
    "pickup_longitude": "double",
    "pickup_latitude": "double",
    "dropoff_longitude": "double",
    "dropoff_latitude": "double",
    "payment_type": "string",
    "fare_amount": "double",
    "surcharge": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "total_amount": "double",
}

RIDE_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in RIDE_FIELDS.items())

MESSAGE_SCHEMA = "msg_offset bigint, msg_partition int, msg_time timestamp_ntz, msg_key string, msg_value string"
MESSAGE_COLUMNS = ("msg_offset", "msg_partition", "msg_time", "msg_key", "msg_value")

LINE_QUARANTINE_SCHEMA = (
    "file_name string, line_text string, reason string, bad_field string"
)
MESSAGE_QUARANTINE_SCHEMA = f"{MESSAGE_SCHEMA}, reason string, bad_field string"


def fields_of_type(*kinds: str) -> list[str]:
    """Names of the ride fields that have one of the given types, in line order."""
    return [name for name, kind in RIDE_FIELDS.items() if kind in kinds]
