"""Business labels: transport modes, weekday names, periods of the day and on-time performance classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelake.functions import ColumnLike, as_column

# Transport modes: bus, light rail and shared bike.
MODES = ("onibus", "metro", "bicicleta")

# Weekday names as published in the marts, starting with Sunday.
WEEKDAY_NAMES = ("Domingo", "Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado")

# Inclusive hour range of each daytime period. All other hours belong to the night period.
DAYTIME_PERIODS = {"pico_manha": (6, 9), "fora_pico": (10, 16), "pico_tarde": (17, 20)}
NIGHT_PERIOD = "noturno"
PEAK_PERIODS = ("pico_manha", "pico_tarde")
PERIODS = (*DAYTIME_PERIODS, NIGHT_PERIOD)

# Minimum percentage for each on-time performance (OTP) class, best class first.
OTP_THRESHOLDS = {"BOM": 90, "REGULAR": 75}
CRITICAL_OTP = "CRITICO"
OTP_CLASSES = (*OTP_THRESHOLDS, CRITICAL_OTP)

# A bus counts as operating above this speed, unless it is out of service.
OPERATING_SPEED_KMH = 10


def weekday_name(day: ColumnLike) -> Column:
    return F.element_at(F.lit(list(WEEKDAY_NAMES)), F.dayofweek(day))


def day_period(hour: ColumnLike) -> Column:
    """Map an hour (0 to 23) to its period of the day."""
    period_by_hour = [NIGHT_PERIOD] * 24
    for period, (first_hour, last_hour) in DAYTIME_PERIODS.items():
        period_by_hour[first_hour : last_hour + 1] = [period] * (
            last_hour - first_hour + 1
        )
    return F.get(F.lit(period_by_hour), as_column(hour).cast("int"))


def is_peak_hour(hour: ColumnLike) -> Column:
    return day_period(hour).isin(*PEAK_PERIODS)


def otp_class(otp_pct: ColumnLike) -> Column:
    """Map an on-time percentage to its OTP class. Null is classified as critical."""
    cases = [
        F.when(as_column(otp_pct) >= threshold, label)
        for label, threshold in OTP_THRESHOLDS.items()
    ]
    return F.coalesce(*cases, F.lit(CRITICAL_OTP))


def is_operating() -> Column:
    """Return whether a GPS reading counts towards OTP. Readings with a null status are never counted."""
    return F.expr(f"speed_kmh > {OPERATING_SPEED_KMH} AND status != 'out_of_service'")
