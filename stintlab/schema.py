"""Table schemas and the channel catalogue shared by every job."""

from pyspark.sql import types as T

# Logger channel names, in the order the logger writes them, with the column each one
# becomes in the sample tables.
CHANNEL_COLUMNS = {
    "Time": "time_s",
    "Lap Number": "lap",
    "Max Straight Speed": "max_straight_speed",
    "Min Corner Speed": "min_corner_speed",
    "Ground Speed": "ground_speed",
    "Tyre Wear FL": "tyre_fl",
    "Tyre Wear FR": "tyre_fr",
    "Tyre Wear RL": "tyre_rl",
    "Tyre Wear RR": "tyre_rr",
    "Fuel Level": "fuel",
}
CHANNELS = list(CHANNEL_COLUMNS)

# Preamble keys of a logger export that every log must carry.
PREAMBLE_KEYS = ["Venue", "Vehicle", "Driver", "Log Date", "Log Time", "Sample Rate", "Duration"]

# Race lengths, in hours, that users may choose for an extended race.
OFFERED_HOURS = [3, 4, 6, 8, 10, 12, 24]

SAMPLE_COLUMNS = list(CHANNEL_COLUMNS.values())
VALUE_COLUMNS = [c for c in SAMPLE_COLUMNS if c not in ("time_s", "lap")]
TYRES = ["tyre_fl", "tyre_fr", "tyre_rl", "tyre_rr"]
WHEELS = {"fl": "FrontLeft", "fr": "FrontRight", "rl": "RearLeft", "rr": "RearRight"}


def _f(name, dtype, nullable=True):
    return T.StructField(name, dtype, nullable)


SAMPLE_FIELDS = [_f("time_s", T.DoubleType()), _f("lap", T.IntegerType())] + [
    _f(c, T.DoubleType()) for c in VALUE_COLUMNS
]

STINT_SAMPLES = T.StructType([_f("race_id", T.StringType()), _f("seq", T.LongType())] + SAMPLE_FIELDS)

RACE_SAMPLES = T.StructType(list(STINT_SAMPLES.fields) + [_f("loaded_at", T.TimestampType())])

EXTENDED_SAMPLES = T.StructType(
    [_f("race_id", T.StringType()), _f("copy_no", T.IntegerType()), _f("seq", T.LongType())] + SAMPLE_FIELDS
)

RACE_META = T.StructType(
    [
        _f("race_id", T.StringType()),
        _f("track", T.StringType()),
        _f("vehicle_class", T.StringType()),
        _f("vehicle_name", T.StringType()),
        _f("driver", T.StringType()),
        _f("race_date", T.DateType()),
        _f("race_time", T.StringType()),
        _f("samples_per_sec", T.DoubleType()),
        _f("duration_s", T.DoubleType()),
        _f("config_name", T.StringType()),
        _f("loaded_at", T.TimestampType()),
    ]
)

RACE_IDS = T.StructType([_f("race_id", T.StringType())])

TRACK_LENGTHS = T.StructType([_f("track", T.StringType()), _f("lap_km", T.DoubleType())])

LOGGER_LINES = T.StructType(
    [_f("file_path", T.StringType()), _f("line_no", T.LongType()), _f("line", T.StringType())]
)

UPLOAD_REQUESTS = T.StructType(
    [
        _f("request_id", T.LongType()),
        _f("file_path", T.StringType()),
        _f("cut", T.IntegerType()),
        _f("hours", T.IntegerType()),
        _f("requested_at", T.TimestampType()),
    ]
)

TABLE_SCHEMAS = {
    "stint_samples": STINT_SAMPLES,
    "race_samples": RACE_SAMPLES,
    "race_meta": RACE_META,
    "comparison": RACE_IDS,
    "last_upload": RACE_IDS,
    "track_lengths": TRACK_LENGTHS,
    "logger_lines": LOGGER_LINES,
    "upload_requests": UPLOAD_REQUESTS,
}

STAGED_SAMPLES = T.StructType(
    [_f("request_id", T.LongType()), _f("race_id", T.StringType()), _f("seq", T.LongType())] + SAMPLE_FIELDS
)
