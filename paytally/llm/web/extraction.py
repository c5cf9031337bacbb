"""Extract the main text of web pages using a graphical model over their DOM trees."""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched
from random import Random

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from paytally.llm.support.tables import uniform
from paytally.llm.support.tasks import text_udf, utf8_bytes
from paytally.llm.web.dom import parse
from paytally.llm.web.features import Forest
from paytally.llm.web.layouts import composed_page
from paytally.llm.web.tree_model import TreeModel, fit

_PAGES_PER_STEP = 50
_MIN_MARGINAL = 0.1


def train_extractor(
    pages: DataFrame,
    max_pages: int = 300,
    max_page_bytes: int = 300_000,
    num_synthetic_pages: int = 1_200,
) -> TreeModel:
    """Fit a model on a sample of ``html`` pages plus synthetic pages (see ``layouts``).

    Label a page by setting ``data-main="1"`` on its main content and ``data-main="0"`` on any
    boilerplate inside it. An unlabelled page contributes to training only if its markup is
    unambiguous, with a single titled ``article``. At most ``max_pages`` distinct pages of up to
    ``max_page_bytes`` each are collected to the driver. The sample is deterministic regardless of
    partitioning. The input may be empty.
    """
    eligible_df = pages.select(utf8_bytes("html").alias("html")).filter(
        length("html") <= max_page_bytes
    )
    sampled_df = eligible_df.filter(
        uniform("html") < max_pages / max(pages.count(), 1)
    ).distinct()
    sample_rows = sampled_df.orderBy(uniform("html")).limit(max_pages).collect()

    htmls = [row.html.decode(errors="replace") for row in sample_rows]
    htmls += map(composed_page, range(num_synthetic_pages))
    Random(0).shuffle(htmls)
    return fit([Forest(trees) for trees in batched(map(parse, htmls), _PAGES_PER_STEP)])


def main_texts(model: TreeModel, htmls: Sequence[bytes]) -> Iterator[str]:
    """Yield the main text of each page.

    A text run is kept if its marginal probability reaches both half the page's maximum and
    ``_MIN_MARGINAL``. The threshold is relative because uncertainty about the outer containers
    lowers all of a page's marginals equally.
    """
    forest = Forest([parse(html.decode(errors="replace")) for html in htmls])
    marginals = model.marginals(forest) * (forest.shares > 0)
    page_max = np.repeat(
        np.maximum.reduceat(marginals, forest.bounds[:-1]), np.diff(forest.bounds)
    )
    is_main = (marginals >= np.maximum(page_max / 2, _MIN_MARGINAL)).tolist()
    for tree, offset in zip(forest.trees, forest.bounds.tolist()):
        yield " ".join(
            text for node, text in tree.texts.items() if is_main[offset + node]
        )


def extract_main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Replace the ``html`` column with ``text``, the main text extracted from the full page.

    Character references are decoded, whitespace is collapsed, and blocks are joined with single
    spaces in document order. Null, empty or boilerplate-only pages produce an empty string. Rows
    are processed independently, so duplicates and empty input are allowed. Other columns pass
    through, but an existing ``text`` column is replaced.
    """
    extract_udf = text_udf(pages.sparkSession, partial(main_texts, model), "string")
    return pages.withColumn("text", extract_udf(utf8_bytes("html"))).drop("html")
