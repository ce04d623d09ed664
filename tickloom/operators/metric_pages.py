"""Validate scraped metric pages and parse them into samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import DECIMAL_PATTERN
from tickloom.functions.times import MINUTE, period_start

FAULTS = ("no_answer", "cut_short", "bad_line")

# NAME VALUE or NAME{le="BOUND"} VALUE
_SAMPLE_PATTERN = rf'[A-Za-z0-9_]+(\{{le="({DECIMAL_PATTERN}|\+Inf)"\}})? ({DECIMAL_PATTERN}|[+-]Inf|NaN)'
# Matches the start of a line that is not empty, a comment or a sample. Only \n ends a line.
_INVALID_LINE_PATTERN = rf"(?md)^(?!#|$|{_SAMPLE_PATTERN}$)"


def page_fault() -> Column:
    """Return the first of ``FAULTS`` that applies to a scrape, or null if it succeeded."""
    body = F.col("body")
    return (
        F.when(body.isNull(), "no_answer")
        .when((body != "") & ~body.endswith("\n"), "cut_short")
        .when(body.rlike(_INVALID_LINE_PATTERN), "bad_line")
    )


def failed_scrapes(scrapes: DataFrame) -> DataFrame:
    """Return the failed scrapes with an added ``fault`` column."""
    return scrapes.withColumn("fault", page_fault()).dropna(subset="fault")


def scrape_availability(scrapes: DataFrame) -> DataFrame:
    """Compute scrape counts, fault counts and the success rate per instance and minute."""
    fault = F.col("fault")
    return (
        scrapes.withColumn("fault", page_fault())
        .groupBy(
            F.col("job_name").alias("service"),
            "instance",
            period_start("scraped_at", MINUTE).alias("minute_start"),
        )
        .agg(
            F.count("*").alias("scrapes"),
            *(F.count_if(fault == name).alias(name) for name in FAULTS),
            F.avg(fault.isNull().cast("double")).alias("availability"),
        )
    )


def parse_page_samples(scrapes: DataFrame) -> DataFrame:
    """Parse valid pages into samples, keeping the first line of each series on a page.

    Duplicates are found by sorting lines within each page, which needs no shuffle or state.
    """
    lines = F.transform(
        F.split("body", "\n"),
        lambda text, index: F.struct(text.alias("text"), (index + 1).alias("line_no")),
    )
    sample_lines = F.filter(
        lines, lambda line: (line.text != "") & ~line.text.startswith("#")
    )
    sample = F.col("sample")
    prev_sample = F.get("samples", F.col("index") - 1)
    return (
        scrapes.where(page_fault().isNull())
        .withColumn(
            "samples",
            F.explode(
                F.array(F.sort_array(F.transform(sample_lines, _parse_sample_line)))
            ),
        )
        .select("*", F.posexplode("samples").alias("index", "sample"))
        .where(~sample.series.eqNullSafe(prev_sample.series))
        .select(
            "scrape_id",
            "sample.line_no",
            "sample.series.metric",
            F.col("job_name").alias("service"),
            "instance",
            "sample.series.le",
            F.col("scraped_at").alias("ts"),
            "sample.value",
        )
    )


def _parse_sample_line(line: Column) -> Column:
    """Parse an already validated sample line into its series, line number and value."""
    metric_name = F.substring_index(F.substring_index(line.text, " ", 1), "{", 1)
    bound = F.split_part(line.text, F.lit('"'), F.lit(2))
    return F.struct(
        F.struct(
            metric_name.alias("metric"),
            F.when(bound != "", bound.cast("double")).alias("le"),
        ).alias("series"),
        line.line_no.alias("line_no"),
        F.substring_index(line.text, " ", -1).cast("double").alias("value"),
    )
