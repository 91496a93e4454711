"""Declarative source configs. Adding a source requires only configuration, not code."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import urlencode, urlsplit

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatetake.functions.files import matches_glob


@dataclass(frozen=True)
class Source:
    """Config for a source whose files land in the lake folder `name`.

    - Type `path`: files matching the glob `pattern`.
    - Type `zip`: members matching the glob `members` in archives matching `pattern`. In `members`, `*`
      also matches path separators.
    - Type `api`: the response to a GET request to `url` with the query parameters `params`. If set,
      `token_variable` names the executor environment variable that holds the bearer token. With `pattern`
      instead of `url`, recorded responses are read from a packed tree.
    """

    name: str
    type: str
    pattern: str | None = None
    members: str = "*"
    url: str | None = None
    params: Mapping[str, object] = field(default_factory=dict)
    token_variable: str | None = None

    @property
    def endpoint(self) -> str:
        """The URL with `params` appended to its query string."""
        parts = urlsplit(self.url)
        return parts._replace(
            query="&".join(
                filter(None, [parts.query, urlencode(self.params, doseq=True)])
            )
        ).geturl()

    def selects(self) -> Column:
        """Return a predicate for rows whose `file_path` matches this source."""
        return (
            F.col("file_path") == self.endpoint
            if self.url
            else matches_glob("file_path", self.pattern)
        )

    def owns(self) -> Column:
        """Return a predicate for inventory rows that came from this source."""
        return (
            (F.col("source_type") == self.type)
            & (F.col("source") == self.name)
            & self.selects()
        )


# The club's daily deliveries: archives containing order exports and both till files.
DELIVERY_SOURCES = (
    Source("orders", "zip", "drop/**.zip", members="*/orders/*.json*"),
    Source("fb_transactions", "zip", "drop/**.zip", members="*/fb_transactions*.csv"),
    Source(
        "boutique_ventes_avoirs",
        "zip",
        "drop/**.zip",
        members="*/boutique_ventes_avoirs*.csv",
    ),
)

LOOSE_SOURCES = (
    Source("orders", "path", "lake/orders/ORDERS_*"),
    Source("tills", "path", "lake/*/*.csv"),
    Source("logs", "path", "logs/*.log"),
)

RECORDED_SOURCES = (Source("feeds", "api", "https://**"),)

ALL_SOURCES = (*DELIVERY_SOURCES, *LOOSE_SOURCES, *RECORDED_SOURCES)


def parse_registry(toml_text: str) -> list[Source]:
    """Parse sources from TOML, where each `[[source]]` table holds the fields of one `Source`."""
    return [Source(**config) for config in tomllib.loads(toml_text).get("source", [])]


def with_source(files: DataFrame, sources: Sequence[Source]) -> DataFrame:
    """Add a `source` column, producing one row per file and distinct matching source name."""
    source_names = F.array(
        *(F.when(source.selects(), source.name) for source in sources)
    )
    return files.withColumn(
        "source", F.explode(F.array_distinct(F.array_compact(source_names)))
    )
