"""Median path loss of the Hata model for small and medium cities, with its suburban and open-area corrections."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RECEIVER_HEIGHT_M = 1.5


def loss_at_one_km(frequency_mhz: Column, antenna_m: Column, tier: Column) -> Column:
    """Path loss in dB at one kilometre; tiers other than suburban and rural count as urban."""
    f = F.log10(frequency_mhz)
    receiver = (F.lit(1.1) * f - 0.7) * RECEIVER_HEIGHT_M - (F.lit(1.56) * f - 0.8)
    urban = F.lit(69.55) + F.lit(26.16) * f - F.lit(13.82) * F.log10(antenna_m) - receiver
    suburban = F.lit(2.0) * F.pow(F.log10(frequency_mhz / 28), F.lit(2.0)) + 5.4
    rural = F.lit(4.78) * f * f - F.lit(18.33) * f + 40.94
    return urban - F.when(tier == "suburban", suburban).when(tier == "rural", rural).otherwise(F.lit(0.0))


def loss_per_decade(antenna_m: Column) -> Column:
    """Additional path loss in dB for ten times the distance."""
    return F.lit(44.9) - F.lit(6.55) * F.log10(antenna_m)


def path_loss_db(frequency_mhz: Column, antenna_m: Column, tier: Column, km: Column) -> Column:
    return loss_at_one_km(frequency_mhz, antenna_m, tier) + loss_per_decade(antenna_m) * F.log10(km)


def reach_km(frequency_mhz: Column, antenna_m: Column, tier: Column, max_loss_db: float) -> Column:
    """Distance at which the path loss comes to ``max_loss_db``."""
    return F.pow(F.lit(10.0), (F.lit(max_loss_db) - loss_at_one_km(frequency_mhz, antenna_m, tier)) / loss_per_decade(antenna_m))
