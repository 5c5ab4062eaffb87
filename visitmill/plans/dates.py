"""Default dates for the built-in queries."""

from datetime import date

from visitmill.config import DateRange

REPORT_DATES = DateRange(date(2016, 8, 1), date(2016, 8, 7))
TRAFFIC_EXPORT_DATES = DateRange(date(2016, 8, 1), date(2016, 8, 3))

# Models are trained on data before these local dates and evaluated on data from these dates onward.
MODEL_CUTOFF = date(2016, 10, 17)
FORECAST_WEEK = date(2016, 11, 7)
