"""Where daily weather comes from: a live service, its recorded responses, or a store of either."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from molinete.schemas import (
    MEASURES,
    METRICS,
    POINT,
    REQUEST,
    WEATHER_ANSWER,
    WEATHER_REQUEST,
)
from molinete.sources.answers import (
    ResponseCache,
    deduplicate_responses,
    validate_responses,
)
from molinete.sources.web import Endpoint, fetch

# The zone tells the service where a day ends. It never shifts a date here.
DEFAULT_TIME_ZONE = "America/Argentina/Mendoza"


@dataclass(frozen=True)
class Period:
    """The days for which weather is requested, both ends included."""

    start: date
    end: date
    tz: str = DEFAULT_TIME_ZONE

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the period ends on {self.end}, before its start on {self.start}"
            )

    @classmethod
    def year(cls, year: int, tz: str = DEFAULT_TIME_ZONE) -> Self:
        """A whole calendar year."""
        return cls(date(year, 1, 1), date(year, 12, 31), tz)

    @classmethod
    def day(cls, day: date, tz: str = DEFAULT_TIME_ZONE) -> Self:
        """One day alone."""
        return cls(day, day, tz)

    def requests(self, places: DataFrame) -> DataFrame:
        """One request per distinct point, however many places share it."""
        days = {
            "start_date": lit(self.start),
            "end_date": lit(self.end),
            "tz": lit(self.tz),
        }
        return places.select(*POINT).dropna().distinct().withColumns(days)


@dataclass(frozen=True)
class RecordedWeatherService:
    """Answers from recorded attempts: the good one with the highest `response_id` wins."""

    responses: DataFrame

    def answer(self, requests: DataFrame) -> DataFrame:
        """Look the requests up. Only the bodies recorded for them are examined."""
        attempts = validate_responses(
            self.responses.join(requests, REQUEST, "left_semi")
        )
        ranked = attempts.select(
            *WEATHER_ANSWER.names, struct("response_id").alias("rank")
        )
        # A bare request ranks below any attempt. Joining it instead would shuffle the bodies again.
        unanswered = requests.withColumn("error", lit("not recorded"))
        stacked = unanswered.unionByName(ranked, allowMissingColumns=True)
        return deduplicate_responses(stacked, REQUEST, "rank")


@dataclass(frozen=True)
class LiveWeatherService:
    """Asks a weather archive over HTTP."""

    endpoint: Endpoint
    measures: Sequence[str] = tuple(MEASURES)

    def answer(self, requests: DataFrame) -> DataFrame:
        """Make the requests, anew for every action. `StoredWeather` makes them only once."""
        parameters = {
            "latitude": col("lat"),
            "longitude": col("lon"),
            "start_date": col("start_date"),
            "end_date": col("end_date"),
            "daily": lit(",".join(METRICS[measure] for measure in self.measures)),
            "timezone": col("tz"),
        }
        return validate_responses(fetch(requests, self.endpoint, parameters)).select(
            *WEATHER_ANSWER.names
        )


class CachedWeatherService(ResponseCache):
    """A store of a weather service's answers."""

    request = WEATHER_REQUEST
