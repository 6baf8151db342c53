"""Streaming jobs that incrementally update result tables as files arrive.

Fridges can be offline for days, and curves are corrected weeks later. Late data must never be
dropped, so none of these jobs sets a watermark. History is stored in tables partitioned by week
rather than in unbounded streaming state. A micro-batch reads stored readings and arrays only for
the weeks it affects. From other weeks it reads one summary per shelf, or the keys of its own curve
ids. Results are independent of batch boundaries, arrival order, duplicates and restarts.
"""

from stockcurves.streaming.curves import DeliveryRescoring, LatestCurves, WeeklyScores
from stockcurves.streaming.purchases import HourlyDemand, UnconfirmedPurchases
from stockcurves.streaming.readings import (
    LandReadings,
    LiveAvailability,
    ScoresFromReadings,
    StockoutAlerts,
)

STREAM_JOBS = {
    "weekly-scores": WeeklyScores,
    "latest-curves": LatestCurves,
    "delivery-rescoring": DeliveryRescoring,
    "land-readings": LandReadings,
    "live-availability": LiveAvailability,
    "scores-from-readings": ScoresFromReadings,
    "stockout-alerts": StockoutAlerts,
    "hourly-demand": HourlyDemand,
    "unconfirmed-purchases": UnconfirmedPurchases,
}
