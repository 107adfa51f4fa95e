"""Weather station files delivered as text, one table row per file line.

A station file is whitespace-separated text: lines 1-31 are a preamble, line
32 names the columns, line 33 gives units and data starts at line 34. Files
differ in which columns they carry, so every data line is matched to its own
file's header by position. The header is one row per file and joins back to
the data lines on the file name; nothing requires a whole file in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialframe.functions import plain_number
from trialframe.sources.tables import spread

HEADER_LINE = 32
FIRST_DATA_LINE = 34

# Station column names and the names they get in the daily table.
MEASURES = {
    "T.Max": "t_max",
    "T.Min": "t_min",
    "Rain": "rain",
    "Evap": "evap",
    "Radn": "radn",
    "VP": "vp",
    "RHmaxT": "rh_max_t",
    "RHminT": "rh_min_t",
}


def tokens(line: Column) -> Column:
    """Fields of a line: split on runs of white space after trimming."""
    return F.split(F.trim(line), r"\s+")


def trial_from_file_name(file_name: Column, prefix: str = "trial_") -> Column:
    """``prefix`` + the second '_'-separated token read as an integer (leading zeros dropped).

    NULL when that token is not a whole number.
    """
    token = F.split_part(file_name, F.lit("_"), F.lit(2))
    number = token.try_cast("decimal(38,0)").cast("string")
    return F.when(token.rlike(r"^[0-9]+$"), F.concat(F.lit(prefix), number))


def _field(name: str) -> Column:
    idx = F.array_position(F.col("_header"), F.lit(name)).cast("int")
    return F.when(idx > 0, F.try_element_at(F.col("_tok"), idx))


def _source(name: str) -> str:
    return next(src for src, dst in MEASURES.items() if dst == name)


def parse_weather_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed daily rows from station-file lines, and the files that hold no data.

    Returns ``(daily, rejects)``. A file without a first data line yields no
    rows and is listed in ``rejects`` with a reason. A 'nan' token, a value
    that is not a plain number, or a column absent from the file's header
    gives NULL.
    """
    with_tokens = spread(lines).select("file_name", "line_no", tokens(F.col("line")).alias("_tok"))
    header = with_tokens.where(F.col("line_no") == HEADER_LINE).select("file_name", F.col("_tok").alias("_header"))
    readable = lines.where(F.col("line_no") == FIRST_DATA_LINE).select("file_name").distinct()
    data = with_tokens.where(F.col("line_no") >= FIRST_DATA_LINE).join(readable, "file_name", "left_semi")
    joined = data.join(header, "file_name", "left")
    # Two steps: pick each field's text, then parse it, so every field is
    # looked up once instead of once per use inside the parsing expression.
    fields = joined.select(
        "file_name",
        "line_no",
        _field("Date").alias("_date"),
        *[_field(src).alias(f"_{dst}") for dst in MEASURES.values() for src in [_source(dst)]],
    )
    daily = fields.select(
        "file_name",
        "line_no",
        trial_from_file_name(F.col("file_name")).alias("trial"),
        F.try_to_date(F.col("_date"), "yyyyMMdd").alias("obs_date"),
        *[plain_number(F.col(f"_{dst}")).alias(dst) for dst in MEASURES.values()],
    )
    files = lines.groupBy("file_name").agg(F.max("line_no").alias("last_line"))
    rejects = files.join(readable, "file_name", "left_anti").select(
        "file_name", "last_line", F.lit("no data lines").alias("reason")
    )
    return daily, rejects


def summarise_weather(daily: DataFrame, by: str = "trial", key_name: str = "TrialCode") -> DataFrame:
    """The eight season measures per trial: means of temperature, radiation,
    vapour pressure and humidity; totals of rain and evaporation (0 when none).

    The whole file period counts. Rows without a trial key are left out.
    Partial aggregation runs before the shuffle.
    """
    return (
        daily.where(F.col(by).isNotNull())
        .groupBy(F.col(by).alias(key_name))
        .agg(
            F.avg("t_max").alias("Avg_Temp_Max"),
            F.avg("t_min").alias("Avg_Temp_Min"),
            F.coalesce(F.sum("rain"), F.lit(0.0)).alias("Total_Rain"),
            F.coalesce(F.sum("evap"), F.lit(0.0)).alias("Total_Evap"),
            F.avg("radn").alias("Avg_Radn"),
            F.avg("vp").alias("Avg_VP"),
            F.avg("rh_max_t").alias("Avg_RHMaxT"),
            F.avg("rh_min_t").alias("Avg_RHMinT"),
        )
    )
