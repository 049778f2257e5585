"""Convert a harvest into search results, for use without a local catalog.

The services have already applied the predicates, so a search's hits are the items on its pages.
Pages are numbered in a global order that is consistent with the page order of every search. Each
item therefore has one ``source_pos`` and is parsed once, even if several searches share its page.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by

from scenecat.missions import CDSE, M2M
from scenecat.operators import cdse_search
from scenecat.operators.criteria import filter_accepted
from scenecat.operators.landsat_search import dataset_order, deduplicate_hits
from scenecat.operators.ranking import number_rows
from scenecat.operators.skew import broadcast_if_small, lookup, many_to_many_join
from scenecat.session import materialize, run_concurrently
from scenecat.sources.harvest import Harvest
from scenecat.sources.responses import ARRIVAL_ORDER, ingest_products, ingest_scenes


class LiveResults:
    """The ``products`` and ``scenes`` returned by the services, each with its raw JSON ``item``.

    Items without a name or ID are quarantined in ``dropped``. With ``brief``, results contain only
    the columns needed to plan a fetch, which avoids parsing attributes, timestamps and bounds.
    """

    def __init__(self, harvest: Harvest, brief: bool = False):
        self.harvest = harvest
        page_positions, products, scenes = run_concurrently(
            harvest.pages.sparkSession,
            lambda: _with_page_position(harvest.pages),
            lambda: ingest_products(harvest.responses, as_sent=True, brief=brief),
            lambda: ingest_scenes(harvest.responses, as_sent=True, brief=brief),
        )
        source_pos = expr("shiftleft(position, 31) + item_no")
        self.products, self.scenes = (
            lookup(result.rows, page_positions, ["response_id"])
            .withColumn("source_pos", source_pos)
            .drop("position")
            for result in (products, scenes)
        )
        self.dropped = products.quarantine.union(scenes.quarantine)

    @property
    def product_columns(self) -> list[str]:
        """The product columns that can be requested through ``fetch``."""
        return ["source_pos", *self.products.drop("source_pos", *ARRIVAL_ORDER).columns]

    def cdse_results(
        self,
        criteria: DataFrame,
        passthrough_columns: Sequence[str] = (),
        fetch: Sequence[str] = (),
    ) -> DataFrame:
        """Return results like ``cdse_search.cdse_results``, keeping each product's last listing."""
        listings = self._hits(CDSE, self.products, "product_id", "name")
        deduplicated = listings.groupBy("search_id", "product_id").agg(
            F.max("source_pos").alias("source_pos"),
            max_by("name", "source_pos").alias("name"),
        )
        hits = lookup(deduplicated, filter_accepted(criteria, CDSE), ["search_id"])
        return cdse_search.returned(hits, self.products, passthrough_columns, fetch)

    def landsat_results(self) -> DataFrame:
        """Return results like ``landsat_search.landsat_results``."""
        return deduplicate_hits(
            self._hits(M2M, self.scenes, "display_id", "entity_id", "dataset")
        )

    def _hits(self, service: str, items: DataFrame, *columns: str) -> DataFrame:
        search_pages = self.harvest.search_pages.where(col("service") == service)
        return many_to_many_join(
            items.select("response_id", "source_pos", *columns),
            search_pages.select("search_id", "response_id"),
            ["response_id"],
        )


def _with_page_position(pages: DataFrame) -> DataFrame:
    """Return each page's ``position``, ordered by dataset or tile, then time range and offset."""
    sort_keys = ["dataset_no", "tile", "since", "skip", "response_id"]
    distinct_pages = (
        pages.withColumn("dataset_no", dataset_order("target"))
        .select(sort_keys)
        .distinct()
    )
    numbered = number_rows(distinct_pages, [], sort_keys).select(
        "response_id", "position"
    )
    return broadcast_if_small(materialize(numbered))
