"""Language-independent DOM node features for the main-content extraction model."""

from collections.abc import Sequence
from enum import IntEnum
from itertools import chain

import numpy as np

from paytally.llm.support.tasks import lengths_to_offsets
from paytally.llm.web.dom import Kind, Role, Tree

# Position of a node relative to a landmark node on the same page.
LandmarkPosition = IntEnum("Place", "NO_LANDMARK ABOVE INSIDE BEFORE AFTER", start=0)

# Each template is a cross of base features, each with at most _FEATURE_CARDINALITY values.
_FEATURE_CARDINALITY = 12
_FEATURE_TEMPLATES = [
    ("kind",),
    ("role",),
    ("role", "has_headline"),
    ("is_clutter", "article", "densest"),
    ("is_clutter", "has_headline", "story"),
    ("is_clutter", "share"),
    ("setting", "has_headline"),
    ("is_set_apart", "in_heading", "story"),
    ("is_clutter", "is_set_apart", "outer_article"),
    ("article", "story", "densest"),
    ("has_headline", "story", "densest"),
    ("kind", "story", "densest"),
    ("kind", "article"),
    ("kind", "first_child", "has_headline"),
    ("kind", "link_density", "links"),
    ("link_density", "length"),
    ("densest", "share"),
    ("is_clutter", "outer_article", "outer_story"),
    ("outer_story", "link_density", "links"),
    ("outer_story", "story", "densest"),
    ("outer_densest", "densest", "has_headline"),
]
_FEATURE_OFFSETS = lengths_to_offsets(
    [_FEATURE_CARDINALITY ** len(template) for template in _FEATURE_TEMPLATES]
)
FEATURE_COUNT = int(_FEATURE_OFFSETS[-1])

# Weight applied to text once per enclosing boilerplate element when selecting a landmark.
_CLUTTER_DISCOUNT = 1e-4
_WRAPPED_SHARE = 0.8
# Text next to a headline that exceeds this length is treated as body text, not a byline.
_BYLINE_CHARS = 80


class Forest:
    """A batch of DOM trees flattened into arrays for level-order traversal.

    Attributes:
        bounds: node offsets; page ``i`` spans nodes ``bounds[i]:bounds[i + 1]``.
        levels: node indices grouped by depth, starting with the roots.
        shares: each leaf's fraction of its page's text; 0 for other nodes.
    """

    def __init__(self, trees: Sequence[Tree]):
        self.trees = trees
        self.bounds = lengths_to_offsets([len(tree.nodes) for tree in trees])
        self._pages = np.repeat(np.arange(len(trees)), np.diff(self.bounds))
        values = chain.from_iterable(node for tree in trees for node in tree.nodes)
        columns = np.fromiter(values, np.int64).reshape(-1, 6).T
        (
            parents,
            self._kinds,
            self._roles,
            self._chars,
            self._link_chars,
            self._labels,
        ) = columns
        self._nodes = np.arange(len(parents))
        self.parents = np.where(
            parents < 0, self._nodes, parents + self.bounds[self._pages]
        )

        depths = (parents >= 0).astype(np.int64)
        ancestors = self.parents
        while depths[ancestors].any():
            depths = depths + depths[ancestors]
            ancestors = ancestors[ancestors]
        level_starts = lengths_to_offsets(np.bincount(depths))[1:-1]
        self.levels = np.split(np.argsort(depths, kind="stable"), level_starts)

        self._ends = self._nodes + self._below(np.ones_like(parents))
        self._total_chars = self._below(self._chars)
        self.shares = self._chars / np.maximum(
            self._total_chars[self.bounds[self._pages]], 1
        )
        self._is_clutter = (self._roles > Role.CONTENT) & (self._kinds != Kind.MAIN)
        self._clutter_depths = self._above(self._is_clutter)

    def features(self) -> np.ndarray:
        """Return feature indices, with one row per node and one column per template."""
        base_features = self._traits()
        columns = [
            offset
            + np.ravel_multi_index(
                [base_features[name] for name in names],
                [_FEATURE_CARDINALITY] * len(names),
            )
            for offset, names in zip(_FEATURE_OFFSETS, _FEATURE_TEMPLATES)
        ]
        return np.stack(columns, axis=1)

    def labels(self) -> np.ndarray:
        """Return each node's label: 1 if it contains main text, 0 if not, -1 on unlabelled pages.

        Labels are inferred for an unannotated page if it has exactly one article outside
        boilerplate and that article has a title. Its non-boilerplate text is then the main text.
        """
        is_clean = self._clutter_depths == 0
        is_article = (self._kinds == Kind.ARTICLE) & is_clean
        in_article = (self._above(is_article) > 0) & is_clean
        has_title = self._per_page(in_article & (self._kinds == Kind.TITLE)) > 0
        is_annotated = self._per_page(self._labels >= 0) > 0
        is_main = np.where(is_annotated, self._labels == 1, in_article) & (
            self._kinds == Kind.TEXT
        )
        is_labelled = is_annotated | (has_title & (self._per_page(is_article) == 1))
        return np.where(is_labelled, self._below(is_main) > 0, -1)

    def _below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        sums = values.astype(np.int64)
        for level in self.levels[:0:-1]:
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def _above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        sums = values.astype(np.int64)
        for level in self.levels[1:]:
            sums[level] += sums[self.parents[level]]
        return sums

    def _per_page(self, mask: np.ndarray) -> np.ndarray:
        return np.bincount(self._pages, mask)[self._pages]

    def _best(self, scores: np.ndarray) -> np.ndarray:
        """For each node, return its page's first top-scoring node; -1 if no score is positive."""
        max_scores = np.maximum.reduceat(scores, self.bounds[:-1])[self._pages]
        candidates = np.where(scores == max_scores, self._nodes, len(scores))
        return np.where(
            max_scores > 0,
            np.minimum.reduceat(candidates, self.bounds[:-1])[self._pages],
            -1,
        )

    def _place(self, landmarks: np.ndarray) -> np.ndarray:
        nodes, ends = self._nodes, self._ends
        conditions = [
            landmarks < 0,
            ends <= landmarks,
            nodes < landmarks,
            nodes < ends[landmarks],
        ]
        positions = [
            LandmarkPosition.NO_LANDMARK,
            LandmarkPosition.BEFORE,
            LandmarkPosition.ABOVE,
            LandmarkPosition.INSIDE,
        ]
        return np.select(conditions, positions, LandmarkPosition.AFTER)

    def _headlines(self, is_heading: np.ndarray, is_content: np.ndarray) -> np.ndarray:
        """Find the heading most likely to be each page's headline rather than the site name."""
        title_match_scores = np.zeros(len(self._nodes))
        for leaf in np.flatnonzero(
            is_heading[self.parents] & (self._kinds == Kind.TEXT)
        ).tolist():
            page = self._pages[leaf]
            text = self.trees[page].texts[leaf - self.bounds[page]]
            title = self.trees[page].title
            if title and (text in title or title in text):
                title_match_scores[self.parents[leaf]] = 1 + min(
                    len(text) / len(title), 1
                )
        is_title = self._kinds == Kind.TITLE
        in_content = self._above(is_content) > 0
        is_link = self._below(self._link_chars) > 0
        scores = (
            1 + 2 * title_match_scores + 2 * is_title + 3 * in_content - 2 * is_link
        )
        # A heading inside the article's own header is not boilerplate.
        depths = self._above(
            self._is_clutter & ~((self._roles == Role.HEADER) & in_content)
        )
        eligible = (is_title | (title_match_scores > 0)) & (self._total_chars > 0)
        return self._best(eligible * scores * 0.25**depths)

    def _containers(self, skip_mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self that is not flagged in ``skip_mask``."""
        containers = self._nodes.copy()
        for level in self.levels[1:]:
            skipped_nodes = level[skip_mask[level]]
            containers[skipped_nodes] = containers[self.parents[skipped_nodes]]
        return containers

    def _densest(self, prose_chars: np.ndarray) -> np.ndarray:
        """Find the container with the most prose in its own paragraphs, lists and quotations."""
        is_text_block = np.isin(
            self._kinds, [Kind.TEXT, Kind.PARAGRAPH, Kind.GROUP, Kind.ITEM]
        )
        # A wrapper around one text node may act as a paragraph, so give its container partial credit.
        is_block_or_wrapper = is_text_block | (
            self._below(self._kinds == Kind.TEXT) == 1
        )
        direct_chars = np.bincount(
            self._containers(is_text_block), prose_chars, len(prose_chars)
        )
        wrapped_chars = np.bincount(
            self._containers(is_block_or_wrapper), prose_chars, len(prose_chars)
        )
        return self._best(
            direct_chars + _WRAPPED_SHARE * np.maximum(wrapped_chars - direct_chars, 0)
        )

    def _traits(self) -> dict[str, np.ndarray]:
        kinds, chars = self._kinds, self._total_chars
        is_heading = np.isin(kinds, [Kind.TITLE, Kind.HEADING])
        is_content = np.isin(kinds, [Kind.MAIN, Kind.ARTICLE]) | (
            self._roles == Role.CONTENT
        )
        prose_chars = (self._chars - self._link_chars) * ~is_heading[self.parents]
        discount = _CLUTTER_DISCOUNT**self._clutter_depths

        densest = self._densest(prose_chars * discount)
        headline = self._headlines(is_heading, is_content)
        headline_pos = self._place(headline)
        has_headline = np.isin(
            headline_pos, [LandmarkPosition.ABOVE, LandmarkPosition.INSIDE]
        )

        # The story landmark is the innermost container with both the headline and body text.
        base_depths = np.where(densest < 0, 0, self._clutter_depths[densest])
        exceeds_base_depth = self._clutter_depths > base_depths
        body_chars = self._below(prose_chars * ~exceeds_base_depth)
        body_share = body_chars / np.maximum(body_chars[self.bounds[self._pages]], 1)
        has_text = body_chars >= np.minimum(body_chars[densest], _BYLINE_CHARS)
        story = self._best(
            ((headline_pos == LandmarkPosition.ABOVE) & has_text) * (self._nodes + 1)
        )
        story = np.where(story < 0, densest, story)

        # Among nodes marked up as content, prefer an article that contains the headline.
        weights = np.where(kinds == Kind.ARTICLE, 100, 1) * np.where(
            has_headline, 1_000, 1
        )
        article = self._best(
            (is_content & ~is_heading) * weights * np.log1p(chars) * discount
        )

        inherited_roles = np.where(self._is_clutter, self._roles, Role.NONE)
        for level in self.levels[1:]:
            unassigned = level[inherited_roles[level] == Role.NONE]
            inherited_roles[unassigned] = inherited_roles[self.parents[unassigned]]
        link_density = self._below(self._link_chars) / np.maximum(chars, 1)
        article_pos, story_pos, densest_pos = map(
            self._place, (article, story, densest)
        )
        return {
            "kind": kinds,
            "first_child": np.where(
                self._ends > self._nodes + 1, np.roll(kinds, -1), Kind.TEXT
            ),
            "role": self._roles,
            "is_clutter": self._is_clutter,
            "setting": inherited_roles,
            "is_set_apart": exceeds_base_depth,
            "in_heading": (chars > 0)
            & (self._below(self._chars * ~is_heading[self.parents]) == 0),
            "has_headline": has_headline,
            "article": article_pos,
            "outer_article": article_pos[self.parents],
            "story": story_pos,
            "outer_story": story_pos[self.parents],
            "densest": densest_pos,
            "outer_densest": densest_pos[self.parents],
            "link_density": np.digitize(link_density, [0.01, 0.3, 0.6]),
            "links": np.minimum(self._below(self._link_chars > 0), 3),
            "length": np.digitize(chars, [1, 20, 80, 320, 1_280]),
            "share": np.digitize(body_share, [1e-9, 0.05, 0.2, 0.5, 0.8, 0.99]),
        }
