"""File name parsing and deterministic, seeded identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CSV_SUFFIX = ".csv"


def is_csv(filename: Column) -> Column:
    """Check for a lowercase .csv suffix, which excludes partial uploads such as .csv.tmp."""
    return filename.endswith(CSV_SUFFIX)


def bank_from_filename(filename: Column) -> Column:
    """Return the text before the first underscore (or the whole name if none), in uppercase."""
    return F.upper(F.substring_index(filename, "_", 1))


def decode_file_name(encoded: Column) -> Column:
    """Percent-decode `_metadata.file_name`, preserving literal plus signs."""
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def seeded_hash(seed: int, salt: str, key: Column) -> Column:
    """Hash a key to a uniform 64-bit integer. Unlike `rand`, it is stable across task retries."""
    return F.xxhash64(key, F.lit(f"{seed}/{salt}"))


def seeded_choice(
    choices: tuple[str, ...], seed: int, salt: str, key: Column
) -> Column:
    """Deterministically pick one of `choices` per key, with equal probability."""
    index = F.pmod(seeded_hash(seed, salt, key), F.lit(len(choices))).cast("int")
    return F.get(F.lit(list(choices)), index)


def seeded_uuid(seed: int, salt: str, key: Column) -> Column:
    """Generate a version 4 UUID per key, deterministic for a given seed and salt."""
    digest = F.md5(F.concat(F.lit(f"{seed}/{salt}/"), key.cast("string")))
    return F.regexp_replace(
        digest, r"(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-8$4-$5"
    )
