"""Input schemas and glob patterns for the raw files."""

SONG_PATTERN = "song_data/*/*/*/*.json"
NESTED_LOG_PATTERN = "log_data/*/*/*.json"
FLAT_LOG_PATTERN = "log_data/*.json"

# JSON field names mapped to Spark types. Parsed columns use the lowercased field names.
SONG_FIELDS = {
    "song_id": "string",
    "title": "string",
    "artist_id": "string",
    "year": "bigint",
    "duration": "double",
    "artist_name": "string",
    "artist_location": "string",
    "artist_latitude": "double",
    "artist_longitude": "double",
    "num_songs": "bigint",
}

LOG_FIELDS = {
    "ts": "bigint",
    "userId": "string",
    "sessionId": "bigint",
    "itemInSession": "bigint",
    "page": "string",
    "song": "string",
    "artist": "string",
    "length": "double",
    "level": "string",
    "firstName": "string",
    "lastName": "string",
    "gender": "string",
    "registration": "bigint",
    "location": "string",
    "userAgent": "string",
    "auth": "string",
    "method": "string",
    "status": "bigint",
}

SONG_COLUMNS = tuple(SONG_FIELDS)
LOG_COLUMNS = tuple(name.lower() for name in LOG_FIELDS)

SONG_DDL = ", ".join(f"{name} {data_type}" for name, data_type in SONG_FIELDS.items())
LOG_DDL = ", ".join(
    f"{name.lower()} {data_type}" for name, data_type in LOG_FIELDS.items()
)
# Archived events also store the date of their source file.
ARCHIVED_LOG_DDL = f"log_date date, {LOG_DDL}"
REJECTED_DDL = "path string, text string, reason string"
ACCOUNTS_DDL = (
    "user_id bigint, first_name string, last_name string, gender string, level string"
)
