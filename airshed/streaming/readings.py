"""Live tables updated from a stream of processed measurements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, max_by, struct, when, zeroifnull

from airshed.functions.text import normalize
from airshed.functions.times import HOUR, floor_time
from airshed.pollutants import POLLUTANTS
from airshed.streaming.live_table import LiveTable


class PollutantGauges(LiveTable):
    """Each pollutant's mean per source country, from the latest poll that includes it.

    An older poll can never become the latest again, so only the latest poll's sum and count are
    stored. This bounds state at three rows per country without a watermark dropping late messages.
    """

    keys = ("source_country", "pollutant")
    schema = """
        source_country string, pollutant string, poll_time timestamp, total double,
        readings bigint"""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Map each tracked pollutant's measurements to partial sums and counts for their poll."""
        return (
            stream_df.dropna(subset=["source_country", "fetched_at"])
            .select(
                "source_country",
                normalize("parameter").alias("pollutant"),
                col("fetched_at").alias("poll_time"),
                col("value").alias("total"),
                lit(1).alias("readings"),
            )
            .filter(col("pollutant").isin(*POLLUTANTS))
        )

    def changed_rows(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the gauges whose latest poll has readings in this batch."""
        sum_cols = ("total", "readings", "added")
        return (
            batch_df.withColumn("added", lit(1))
            .unionByName(self._table.read(before=batch_id), allowMissingColumns=True)
            .groupBy(*self.keys, "poll_time")
            .agg(*[F.sum(name).alias(name) for name in sum_cols])
            .groupBy(*self.keys)
            .agg(
                *[
                    max_by(name, "poll_time").alias(name)
                    for name in ("poll_time", *sum_cols)
                ]
            )
            .filter(col("added") > 0)
            .drop("added")
        )

    def read(self) -> DataFrame:
        """Return three rows per country. A pollutant with no readings has a gauge of 0."""
        poll = struct("poll_time", "total", "readings")
        pollutant_cols = [
            F.max(when(col("pollutant") == name, poll)).alias(name)
            for name in POLLUTANTS
        ]
        return (
            super()
            .read()
            .groupBy("source_country")
            .agg(F.max("poll_time").alias("updated_at"), *pollutant_cols)
            .unpivot(
                ["source_country", "updated_at"], list(POLLUTANTS), "pollutant", "poll"
            )
            .select(
                "source_country",
                "pollutant",
                zeroifnull(col("poll.total") / col("poll.readings")).alias("gauge"),
                zeroifnull("poll.readings").alias("readings"),
                "poll.poll_time",
                "updated_at",
            )
        )


class HourlyCityMeans(LiveTable):
    """Hourly city means over readings deduplicated across polls.

    Every reading is retained in the on-disk state store, so none is dropped or double-counted
    however late it arrives.
    """

    keys = ("hour_start", "city", "parameter", "unit")
    schema = """
        hour_start timestamp, city string, parameter string, unit string, readings bigint,
        avg_value double, max_value double"""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Deduplicate readings and aggregate them by hour.

        Every duplicate is shuffled, in the column order below. This order compresses well because
        fields shared by many rows are adjacent and precede the variable-length names.
        """
        # The state store compares keys as bytes, so add zero to normalize -0.0 to 0.0.
        readings = stream_df.filter(col("measurement_time").isNotNull()).select(
            (col("value") + 0.0).alias("value"),
            "measurement_time",
            floor_time("measurement_time", HOUR).alias("hour_start"),
            "unit",
            "parameter",
            "location",
            "city",
        )
        return (
            readings.dropDuplicates()
            .groupBy(*self.keys)
            .agg(
                count("*").alias("readings"),
                avg("value").alias("avg_value"),
                F.max("value").alias("max_value"),
            )
        )


class LatestReadings(LiveTable):
    """Each station's latest reading per parameter. A late, older reading never replaces it."""

    keys = ("city", "location", "parameter")
    schema = """
        city string, location string, parameter string, value double, unit string,
        measurement_time timestamp, kafka_timestamp timestamp"""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Keep the latest reading per key, breaking ties by Kafka message order."""
        order_cols = (
            "measurement_time",
            "kafka_timestamp",
            "kafka_partition",
            "kafka_offset",
        )
        output_cols = ("value", "unit", "measurement_time", "kafka_timestamp")
        return (
            stream_df.dropna(subset=["city", "location", "measurement_time"])
            .groupBy(*self.keys)
            .agg(F.max(struct(*order_cols, "value", "unit")).alias("latest"))
            .select(*self.keys, *[f"latest.{name}" for name in output_cols])
        )
