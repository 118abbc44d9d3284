"""Default year, date and date ranges for the queries."""

from datetime import date

from molinete.schemas import PUBLISHED_YEAR
from molinete.sources.weather_service import Period

YEAR = PUBLISHED_YEAR
DAY = date(YEAR, 1, 15)
WHOLE_YEAR = Period.year(YEAR)
FEBRUARY = Period(date(YEAR, 2, 1), date(YEAR, 2, 29))
