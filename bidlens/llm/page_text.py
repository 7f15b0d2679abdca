"""Main text of web pages by the containers that a host's pages agree on.

Each page scores its containers by the text they hold.  Paths are generalised
to tags and classes without digits, and the pages of a host vote on them.  The
winning path then selects the text of every page of the host, together with
what stands beside that container and is mostly unlinked: titles, leads and
further sections.  The same vote throws out containers that say the same on
most pages (rights, authors, notices) and, outside an ``article`` element, those
that hold little of the text (weather, teasers).  A page without the winning
path uses its own best container.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.session import materialize

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[/!?][^>]*>|[^<]+|<",
    re.S | re.I,
)
_NAMED = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
#: Elements that never hold article text.
_ASIDE_TAGS = {"nav", "header", "footer", "aside", "form", "button", "dialog", "menu", "head"}
#: Of these, elements that some pages wrap around everything, or never close.
_WRAPPER_TAGS = {"form", "head", "header"}
#: Class, id and role words of menus, notices, adverts, sharing and reader comments.
_ASIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
    "contentinfo", "cookie", "cookies", "consent", "disqus", "footer", "header", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "notices", "pagination", "popup", "promo", "related", "replies", "respond", "search", "share", "sharing", "sidebar",
    "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: Words that say where or what part an element is; with them a name still means what its other words say.
_PLACE_WORDS = {
    "area", "bar", "block", "body", "bottom", "box", "container", "div", "form", "inner", "item", "left", "list", "main", "outer", "page", "primary",
    "right", "secondary", "section", "site", "top", "wrap", "wrapper",
}
#: Elements of running text, whatever they are named.
_TEXT_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6", "p"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q",
    "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
_CONTAINERS = {"article", "main", "section", "div", "td", "body", "html", "blockquote"}
_ENDS_ITSELF = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Outside an article element, containers with less than this share of a page's text, on average, don't belong to the article.
LEAST_PART = 0.05
#: Containers are judged by their host if at least this share of its pages have them, and their repetition from this many pages on.
JUDGED_SHARE = 0.02
REPEATED_PAGES = 3
_STOPS = {"ul", "ol", "dl", "table"} | _CONTAINERS


def _named_aside(names: str) -> bool:
    """Whether one of the class, id and role names as a whole stands for an aside: ``site-footer``, but not ``has-sidebar``."""
    for name in names.split():
        words = {w for w in re.split(r"[^a-z]+", name) if w}
        if words & _ASIDE_WORDS and words <= _ASIDE_WORDS | _PLACE_WORDS:
            return True
    return False


def _main_asides(asides: list[tuple[int, bool]], articles: list[int], held: Counter) -> set[int]:
    """Which supposed asides hold an article or, on a page without one, most of the unlinked text.

    ``asides`` has each one's parent and whether it may wrap a page,
    ``articles`` the aside around each article, and ``held`` the characters by
    innermost aside and article; -1 stands for none.  Articles under half the
    length of the longest, such as teasers, don't count.
    """
    sizes, inside = Counter(), [0] * len(asides)
    total = 0
    for (aside, article), n in held.items():
        sizes[article] += n
        if aside < 0:
            total += n
        else:
            inside[aside] += n
    for k in range(len(asides) - 1, -1, -1):
        parent, wraps = asides[k]
        if wraps and parent >= 0:
            inside[parent] += inside[k]
        elif wraps:
            total += inside[k]
    longest = max((sizes[k] for k in range(len(articles))), default=0)
    if not longest:
        return {k for k, (_, wraps) in enumerate(asides) if wraps and 2 * inside[k] > total}
    main = set()
    for k, aside in enumerate(articles):
        while 2 * sizes[k] >= longest and aside >= 0:
            main.add(aside)
            aside = asides[aside][0]
    return main


def text_blocks(page: str) -> list[tuple[tuple[str, ...], str, int]]:
    """Blocks of visible text outside asides: container path, text and characters inside links."""
    blocks, main = _text_blocks(page, set())
    return _text_blocks(page, main)[0] if main else blocks


def _text_blocks(page: str, main: set[int]) -> tuple[list[tuple[tuple[str, ...], str, int]], set[int]]:
    """The blocks if the asides numbered in ``main`` are none, and the numbers of those that should not be."""
    # tag, its name in paths, whether it is in an aside, innermost supposed aside and article
    open_tags: list[tuple[str, str | None, bool, int, int]] = []
    asides: list[tuple[int, bool]] = []
    articles: list[int] = []
    held: Counter = Counter()
    blocks, parts, linked = [], [], 0

    def close_block() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((("page", *(t[1] for t in open_tags if t[1])), text, linked))
        parts, linked = [], 0

    for match in _TOKEN.finditer(page):
        raw, end, tag, attributes = match.groups()
        if tag is None:
            token = match[0]
            if raw or token.startswith("<") and len(token) > 1:
                continue
            in_link = any(t[0] == "a" for t in open_tags)
            if not in_link:
                held[open_tags[-1][3:] if open_tags else (-1, -1)] += len(token.strip())
            if not (open_tags and open_tags[-1][2]):
                parts.append(token)
                if in_link and not any(t[0] == "h1" for t in open_tags):  # a title may link to its own page
                    linked += len(token)
            continue
        tag = tag.lower()
        if tag not in _INLINE:
            close_block()
        if tag in _VOID:
            continue
        if end:
            at = next((k for k in range(len(open_tags) - 1, -1, -1) if open_tags[k][0] == tag), None)
            # an inline end tag doesn't reach beyond the block it stands in
            if at is not None and not (tag in _INLINE and any(t[0] in _STOPS for t in open_tags[at + 1 :])):
                del open_tags[at:]
            continue
        ends = _ENDS_ITSELF.get(tag) or ({"p"} if tag not in _INLINE else None)
        for k in range(len(open_tags) - 1, -1, -1) if ends else ():
            if open_tags[k][0] in ends:
                del open_tags[k:]
                break
            if open_tags[k][0] in _STOPS:
                break
        named = {k.lower(): v.strip("\"'").lower() for k, v in _NAMED.findall(attributes)} if attributes else {}
        in_aside, around, article = open_tags[-1][2:] if open_tags else (False, -1, -1)
        named_aside = bool(named) and tag not in _TEXT_TAGS and _named_aside(" ".join(named.values()))
        if tag in ("article", "main"):
            if not named_aside:
                articles.append(around)
                article = len(articles) - 1
            named_aside = False
        hidden = bool(attributes and _HIDDEN.search(attributes))
        titles = tag == "header" and any(t[0] == "article" for t in open_tags)  # an article's own header holds its title
        if tag in _ASIDE_TAGS and not titles or hidden or named_aside and tag not in ("html", "body"):
            asides.append((around, not hidden and (tag in _WRAPPER_TAGS or tag not in _ASIDE_TAGS)))
            around = len(asides) - 1
            in_aside = in_aside or around not in main
        classes = ".".join(sorted(re.sub(r"[\d_/-]+", "", c) for c in named.get("class", "").split()))
        name = (f"{tag}.{classes}" if classes else tag) if tag in _CONTAINERS else None
        open_tags.append((tag, name, in_aside, around, article))
    close_block()
    return blocks, _main_asides(asides, articles, held) if asides else set()


def container_scores(blocks: list[tuple[tuple[str, ...], str, int]]) -> Counter:
    """Text held by each container path, less linked text; a parent gets half of what its child has."""
    scores: Counter = Counter()
    for path, text, linked in blocks:
        value = max(0.0, len(text) - 2.0 * linked)
        for depth in range(len(path), max(0, len(path) - 3), -1):
            scores["/".join(path[:depth])] += value
            value /= 2
    return scores


def container_texts(blocks: list[tuple[tuple[str, ...], str, int]]) -> tuple[Counter, dict[str, int]]:
    """Length and checksum of all text in each container path."""
    sizes, sums = Counter(), {}
    for path, text, _ in blocks:
        data = text.encode("utf-8", "replace")
        for depth in range(1, len(path) + 1):
            name = "/".join(path[:depth])
            sizes[name] += len(text)
            sums[name] = zlib.crc32(data, sums.get(name, 0))
    return sizes, sums


_VOTES = "host string, path string, text long, share double, part double"


def _score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1)):
            blocks = text_blocks(page.as_py() or "")
            scores = container_scores(blocks)
            total = sum(scores.values()) or 1
            sizes, sums = container_texts(blocks)
            for path, size in sizes.items():
                share = scores[path] / total
                rows.append((host, path, sums[path], share if share > 0.1 else 0.0, size / sizes["page"]))
        columns = list(zip(*rows)) or [()] * 5
        kinds = (pa.string(), pa.string(), pa.int64(), pa.float64(), pa.float64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["host", "path", "text", "share", "part"])


def host_votes(pages: DataFrame) -> DataFrame:
    """``host, vote`` from ``host, page``: the winning ``path``, and the paths that are ``repeated`` or ``small`` on the host's pages.

    Ties go to the last path in alphabetical order.  Texts count as repeated if
    they differ less than half as often as whole pages do, so that copies of
    pages don't matter.
    """
    texts = pages.select("host", "page").mapInArrow(_score, _VOTES).groupBy("host", "path", "text")
    texts = texts.agg(F.count("*").alias("n"), F.sum("share").alias("share"), F.sum("part").alias("part"))
    paths = texts.groupBy("host", "path").agg(F.sum("n").alias("n"), F.count("*").alias("texts"), F.sum("share").alias("votes"), (F.sum("part") / F.sum("n")).alias("part"))
    paths = materialize(paths, "container-votes")
    best = paths.where("votes > 0").groupBy("host").agg(F.max(F.struct("votes", "path")).path.alias("path"))
    whole = paths.where("path = 'page'").select("host", F.col("n").alias("pages"), F.col("texts").alias("page_texts"))
    repeated = (F.col("n") >= REPEATED_PAGES) & (2 * F.col("texts") * F.col("pages") < F.col("page_texts") * F.col("n"))
    small = (F.col("part") < LEAST_PART) & ~F.col("path").rlike(r"/(article|main)\b")
    judged = paths.join(whole, "host").where(F.col("n") >= JUDGED_SHARE * F.col("pages")).where(repeated | small)
    # a page has few containers, so few paths are on so many of a host's pages
    listed = lambda which: F.sort_array(F.collect_list(F.when(which, F.col("path"))))
    judged = judged.groupBy("host").agg(listed(repeated).alias("repeated"), listed(small).alias("small"))
    none = F.array().cast("array<string>")
    vote = F.struct("path", F.coalesce("repeated", none).alias("repeated"), F.coalesce("small", none).alias("small"))
    return best.join(judged, "host", "left").select("host", vote.alias("vote"))


def _with_surroundings(blocks: list[tuple[tuple[str, ...], str, int]], best: tuple[str, ...], repeated: set[str], small: set[str]) -> list[str]:
    """Text under the path ``best`` and of the parts beside it that are mostly unlinked, in the page's order.

    A part is a container that branches off from the path, with all it holds,
    or a single block directly in one of the path's containers.  Parts in
    ``small`` are left out, and so are containers in ``repeated`` wherever they
    stand, except those around ``best``.
    """
    parts, sizes, links = [], Counter(), Counter()
    for k, (path, text, linked) in enumerate(blocks):
        shared = next((i for i, (a, b) in enumerate(zip(path, best)) if a != b), min(len(path), len(best)))
        part = best if shared == len(best) else path[: shared + 1] if len(path) > shared else k
        if repeated and any("/".join(path[:depth]) in repeated for depth in range(shared + 1, len(path) + 1)):
            part = None
        elif small and part != best and part != k and "/".join(part) in small:
            part = None
        parts.append(part)
        sizes[part] += len(text)
        links[part] += linked
    return [text for part, (_, text, _) in zip(parts, blocks) if part == best or part is not None and 2 * links[part] < sizes[part]]


def main_text(page: str | None, path: str | None, repeated: Iterable[str] = (), small: Iterable[str] = ()) -> str:
    """Text of the article around ``path``, or around the page's best container if it has no text there."""
    blocks = text_blocks(page or "")
    best = tuple(path.split("/")) if path else None
    if not best or not any(at[: len(best)] == best for at, _, _ in blocks):
        scores = container_scores(blocks)
        best = tuple(max(scores, key=lambda p: (scores[p], p)).split("/")) if any(scores.values()) else None
    return " ".join(_with_surroundings(blocks, best, set(repeated), set(small))) if best else ""


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes = batch.column(3).to_pylist()
        texts = [main_text(page.as_py(), **(vote or {"path": None})) for page, vote in zip(batch.column(2), votes)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["row", "url", "text"])


def extract_main_text(pages: DataFrame, id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """``id, url, text`` for every page; pages that are null, empty or without article text give an empty text.

    Pages without a host vote together.  Repeated rows are extracted each, and
    further columns are left out.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url).cast("string"), r"^[a-zA-Z][\w+.-]*://(?:[^/@]*@)?([^/:?#]*)", 1)), F.lit(""))
    source = pages.select(F.col(id).alias("row"), F.col(url).cast("string").alias("url"), F.col(page).cast("string").alias("page"), host.alias("host"))
    winners = materialize(host_votes(source), "paths")
    common = winners.groupBy("vote").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "vote").select("vote").limit(1)
    usual = common.first()
    # hosts that agree with the most common vote need no row, which keeps this side small enough to broadcast where templates are alike
    lists = lambda values: F.lit(list(values)).cast("array<string>")
    alike = F.struct(F.lit(usual.vote.path).alias("path"), lists(usual.vote.repeated).alias("repeated"), lists(usual.vote.small).alias("small")) if usual else None
    others = materialize(winners.where(F.col("vote") != alike), "paths") if usual else winners
    joined = source.join(others, "host", "left").select("row", "url", "page", (F.coalesce("vote", alike) if usual else F.col("vote")).alias("vote"))
    kind = dict(source.dtypes)["row"]
    return joined.mapInArrow(_extract, f"row {kind}, url string, text string").select(F.col("row").alias(id), F.col("url").alias(url), "text")
