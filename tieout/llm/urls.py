"""URL parsing helpers."""

import re
from collections import defaultdict
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.llm.documents import sanitize_text

# Common multi-label public suffixes. Every top-level domain also counts as a suffix.
PUBLIC_SUFFIXES = tuple(
    "ac.jp ac.uk blogspot.com co.id co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br "
    "com.cn com.mx com.sg com.tr com.tw edu.au github.io gov.au gov.uk net.au org.au org.uk".split()
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_SUFFIX_RULE = re.compile(r"(!|\*\.|)(.*)")


def page_id() -> Column:
    return F.col("page_id").cast("long").alias("page_id")


def url_host() -> Column:
    """Extract the host from `url` (after the first `://`, up to `/`, `?` or `#`), lowercasing A-Z."""
    host = F.regexp_extract(sanitize_text("url"), _HOST_AND_PATH, 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase).alias("host")


def url_path() -> Column:
    """Extract the path, up to `?` or `#`. Host and path are empty if `url` is null or lacks `://`."""
    return F.regexp_extract(sanitize_text("url"), _HOST_AND_PATH, 2).alias("path")


def normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot from `host`."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def suffix_and_domain(host: Column, suffixes: Sequence[str]) -> tuple[Column, Column]:
    """Return a normalized host's longest public suffix and its registrable domain (eTLD+1).

    `suffixes` use Public Suffix List syntax: the wildcard `*.ck` matches any single label before
    `ck`, and the exception `!www.ck` excludes that name. An IP address is its own domain and has an
    empty suffix.
    """
    rule_groups = defaultdict(list)
    for rule in suffixes:
        prefix, name = _SUFFIX_RULE.fullmatch(rule.lower()).groups()
        rule_groups[prefix, name.count(".") + 1].append(name)
    exception_lengths, match_lengths = [], []
    for (prefix, n_labels), names in rule_groups.items():
        suffix = F.substring_index(host, ".", -n_labels)
        if prefix == "!":
            exception_lengths.append(F.when(suffix.isin(names), n_labels - 1))
        elif prefix == "*.":
            match_lengths.append(
                F.when(suffix.isin(names) & (suffix != host), n_labels + 1)
            )
        else:
            match_lengths.append(F.when(suffix.isin(names), n_labels))
    suffix_length = F.coalesce(
        *exception_lengths, F.array_max(F.array(F.lit(1), *match_lengths))
    )

    def get_last_labels(n_labels: Column) -> Column:
        return F.call_function("substring_index", host, F.lit("."), -n_labels)

    is_ip_address = host.rlike(r"^(\[.*\]|[0-9.]+)\z")
    return (
        F.when(is_ip_address, "")
        .otherwise(get_last_labels(suffix_length))
        .alias("suffix"),
        F.when(is_ip_address, host)
        .otherwise(get_last_labels(suffix_length + 1))
        .alias("domain"),
    )


def parse_suffix_rules(text: str) -> list[str]:
    """Parse the rules of a Public Suffix List, skipping comments and blank lines."""
    first_tokens = (token for line in text.splitlines() for token in line.split()[:1])
    return [token for token in first_tokens if not token.startswith("//")]
