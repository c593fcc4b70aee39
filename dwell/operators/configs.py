"""Audit of the fleet's saved network settings.

The setup form trims every field, blanks the five addresses unless static
addressing is chosen, and reports the first rule a form breaks: SSID
required; with static addressing, IP, gateway and subnet valid, then DNS 1
and DNS 2 valid when given. The device itself joins with static addressing
only when IP, gateway and subnet all parse. Passwords are never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.functions.network import clean_text, is_ipv4

ADDRESS_FIELDS = ["ip", "gateway", "subnet", "dns1", "dns2"]


def normalize_configs(configs: DataFrame) -> DataFrame:
    """Trimmed fields; null text as empty; addresses blank unless static."""
    static = F.coalesce(F.col("use_static"), F.lit(False))
    cols = [F.when(static, clean_text(f)).otherwise(F.lit("")).alias(f) for f in ADDRESS_FIELDS]
    return configs.select("device_id", "mac", clean_text("ssid").alias("ssid"),
                          static.alias("use_static"), *cols, "updated_at")


def first_error(norm: DataFrame) -> DataFrame:
    def optional_bad(f):
        return (F.col(f) != "") & ~is_ipv4(f)

    required_bad = ~is_ipv4("ip") | ~is_ipv4("gateway") | ~is_ipv4("subnet")
    err = (F.when(F.col("ssid") == "", F.lit("ssid"))
           .when(F.col("use_static") & required_bad, F.lit("ip"))
           .when(F.col("use_static") & optional_bad("dns1"), F.lit("dns1"))
           .when(F.col("use_static") & optional_bad("dns2"), F.lit("dns2")))
    return norm.withColumn("first_error", err)


def audit_configs(configs: DataFrame) -> DataFrame:
    """One row per saved form with its normalised fields and first broken rule."""
    return first_error(normalize_configs(configs)).select(
        "device_id", "ssid", "use_static", *ADDRESS_FIELDS, "first_error")


def addressing_mode(configs: DataFrame) -> DataFrame:
    """How each device joins: unconfigured, static or dhcp."""
    norm = normalize_configs(configs)
    static_ok = is_ipv4("ip") & is_ipv4("gateway") & is_ipv4("subnet")
    mode = (F.when(F.col("ssid") == "", F.lit("unconfigured"))
            .when(static_ok, F.lit("static"))
            .otherwise(F.lit("dhcp")))
    return norm.select("device_id", "mac", mode.alias("mode"), "updated_at")


def address_check(configs: DataFrame) -> DataFrame:
    """Every non-empty raw address field (trimmed) with its validity."""
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), clean_text(f).alias("value")) for f in ADDRESS_FIELDS])
    return (configs.select("device_id", F.explode(pairs).alias("p"))
            .select("device_id", "p.field", "p.value")
            .where(F.col("value") != "")
            .withColumn("valid", is_ipv4("value")))


def error_summary(audit: DataFrame) -> DataFrame:
    return (audit.groupBy(F.coalesce("first_error", F.lit("ok")).alias("first_error"))
            .agg(F.count(F.lit(1)).alias("devices")))
