"""Column expressions for curing-sensor data: register decoding, Nurse-Saul
maturity increments, strength curves and little-endian binary fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default log strength curve, strength = a + b ln(maturity) in MPa with
# maturity in degree-Celsius hours (natural logarithm).
DEFAULT_A = -35.4926
DEFAULT_B = 7.5004
# Datum temperature of the Nurse-Saul maturity function, in degrees Celsius.
DATUM_C = -10.0
# Value assumed for a failed read when no good reading precedes it.
SEED_TEMP_C = 25.0
# Sensor resolution: one register step in degrees Celsius.
STEP_C = 0.0625


def register_temperature(b0: Column, b1: Column) -> Column:
    """Twelve-bit two's complement of ``b0 * 16 + floor(b1 / 16)`` times 0.0625 degC."""
    raw = b0 * 16 + F.floor(b1 / 16)
    signed = F.when(raw >= 2048, raw - 4096).otherwise(raw)
    return signed.cast("double") * STEP_C


def maturity_increment(avg_temp: Column, datum: float = DATUM_C, dt_hours: float = 1.0) -> Column:
    """Nurse-Saul increment ``max(T - datum, 0) * dt``."""
    return F.greatest(avg_temp - F.lit(datum), F.lit(0.0)) * F.lit(dt_hours)


def log_strength(maturity: Column, a: Column | float = DEFAULT_A, b: Column | float = DEFAULT_B,
                 clamp: bool = True) -> Column:
    """``a + b ln(maturity)``; with ``clamp`` the result is floored at 0 and a
    non-positive maturity gives 0."""
    a = a if isinstance(a, Column) else F.lit(a)
    b = b if isinstance(b, Column) else F.lit(b)
    curve = a + b * F.log(maturity)
    if not clamp:
        return curve
    return F.when(maturity <= 0, F.lit(0.0)).otherwise(F.greatest(curve, F.lit(0.0)))


def le_uint(content: Column, offset: Column, width: int = 4) -> Column:
    """Unsigned little-endian integer of ``width`` bytes at 0-based ``offset``."""
    total = None
    for i in range(width):
        byte = F.conv(F.hex(F.substring(content, offset + 1 + i, 1)), 16, 10).cast("long")
        term = byte * F.lit(256**i)
        total = term if total is None else total + term
    return total


def float32_from_bits(bits: Column) -> Column:
    """IEEE-754 single-precision value of an unsigned 32-bit pattern; NaN and
    infinities come back as NULL."""
    sign = F.when(F.shiftright(bits, 31) == 1, F.lit(-1.0)).otherwise(F.lit(1.0))
    exponent = F.shiftright(bits, 23).bitwiseAND(0xFF)
    mantissa = bits.bitwiseAND(0x7FFFFF).cast("double")
    normal = sign * (F.lit(1.0) + mantissa / F.lit(2.0**23)) * F.pow(F.lit(2.0), exponent - 127)
    subnormal = sign * mantissa / F.lit(2.0**23) * F.lit(2.0**-126)
    return F.when(exponent == 255, None).when(exponent == 0, subnormal).otherwise(normal)
