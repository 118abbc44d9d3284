"""Asking for one municipality by its name and province: live, or from a recorded gazetteer."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    get,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from molinete.schemas import GAZETTEER_BODY, PLACE, PLACE_KEY, PLACES
from molinete.sources.answers import ResponseCache, validate_responses
from molinete.sources.web import Endpoint, fetch

# The fields of the service's record, with their names in a table of official places.
_OFFICIAL_COLUMN_MAPPING = {
    "id": "municipio_id",
    "nombre": "nombre",
    "centroide_lat": "lat",
    "centroide_lon": "lon",
    "provincia_nombre": "provincia_nombre",
}
_NO_HIT_ERROR = "no hit"


@dataclass(frozen=True)
class LivePlaceService:
    """Asks the gazetteer over HTTP for its best hit. An answer without one is a failure."""

    endpoint: Endpoint

    def answer(self, requests: DataFrame) -> DataFrame:
        """Make the requests, anew for every action. `StoredPlaces` makes them only once."""
        parameters = {
            "provincia": col("provincia"),
            "nombre": col("municipio"),
            "max": lit(1),
            "aplanar": lit(True),
        }
        answers = validate_responses(fetch(requests, self.endpoint, parameters))
        return _flag_missing_hits(
            answers.withColumn("body", when(_parse_top_hit().isNotNull(), col("body")))
        )


@dataclass(frozen=True)
class RecordedPlaceService:
    """Answers requests for folded places from a table of `official_places`."""

    official: DataFrame

    def answer(self, requests: DataFrame) -> DataFrame:
        """Look the requests up, and word each hit as the live service would."""
        record = struct(
            *(
                col(ours).alias(theirs)
                for theirs, ours in _OFFICIAL_COLUMN_MAPPING.items()
            )
        )
        body = to_json(struct(array(record).alias("municipios")))
        hits = self.official.select(*PLACE_KEY, body, lit(None).cast("string"))
        return _flag_missing_hits(
            requests.join(hits.toDF(*PLACE, "body", "error"), PLACE, "left")
        )


class CachedPlaceService(ResponseCache):
    """A store of a place service's answers."""

    request = PLACES


def parse_place_responses(answers: DataFrame) -> DataFrame:
    """The hits among the answers, as a table of `official_places` keyed by what was asked for."""
    hits = (
        answers.filter(isnull("error"))
        .select(*PLACE, _parse_top_hit())
        .toDF(*PLACE_KEY, "hit")
    )
    fields = (
        col("hit")[theirs].alias(ours)
        for theirs, ours in _OFFICIAL_COLUMN_MAPPING.items()
    )
    return hits.select(*PLACE_KEY, *fields)


def _parse_top_hit() -> Column:
    return get(from_json("body", GAZETTEER_BODY)["municipios"], 0)


def _flag_missing_hits(answers: DataFrame) -> DataFrame:
    error = when(isnull("body"), coalesce("error", lit(_NO_HIT_ERROR)))
    return answers.select(*PLACE, "body", error.alias("error"))
