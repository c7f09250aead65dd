"""Main text of web pages by template deduction over equivalence classes.

Pages of one host share a template. Its tokens are container elements, told apart
by their path. Tokens that occur equally often on every page have equal occurrence
vectors and form an equivalence class; a class that enough pages support belongs to
the template. The classes nest by their paths, and the text between their tokens
fills the template's slots. The innermost template token that holds most of a host's
text lies in the article or around it. The outermost article or main element around
that token marks the article's slots; without one, the innermost token around all text
that differs between pages does. Hosts seen once use the template that all pages have
in common.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstream.llm import text
from haulstream.llm.sides import sent_if_small

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|</?[a-zA-Z][^>]*>""", re.S
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements whose content is no text, or not the page's own.
_RAW = set("script style title textarea noscript template iframe svg math object select option button".split())
# Elements that hold others and so make up a page's structure.
_CONTAINERS = set("html head body main article section div nav header footer aside form dialog menu table ul ol dl figure".split())
_BLOCKS = _CONTAINERS | set("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption blockquote pre hr address fieldset legend figcaption".split())
# Parts of a page that are never the article, by element or by a word of their class, id or role.
_ASIDE = set("head nav header footer aside form dialog menu".split())
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|banner|promo\w*|cookies?|consent|notices?|alert|popup|modal|newsletter|subscri\w*"
    r"|sidebar|menu|nav\w*|breadcrumbs?|header|footer|comments?|respond|disqus|share|sharing|social|related|search)(?:$|[\s_-])",
    re.I,
)
# A class, id or role that is a thread of readers' comments as a whole, not a word about one.
_THREAD = re.compile(r"(?:^|\s)(?:comments?(?:[-_](?:area|list|section|thread|wrapper))?|respond|disqus_thread)(?:$|\s)", re.I)
_CERTAIN, _NAMED, _COMMENTS = 1, 2, 3
# Hosts whose content tokens are sent to every task; more of them are joined by a shuffle.
SMALL_HOSTS = 200_000
# Part of a host's pages that must support a class, and of its text that the content token must hold.
SUPPORT, MOST = 0.5, 0.5


def blocks(page: str) -> Iterator[tuple[str, str]]:
    """``(path, text)`` of each container that opens, without text, and of each text block, in page order.

    Only what may be content counts. The path names the open containers. Inline elements don't end a block; a line
    break is white space. Missing end tags are tolerated. A name such as sidebar also stands on the wrappers of whole
    pages, so it never makes an aside of a page's body, main part or article, or of a container with most of the text.
    """
    # Path, number of the parent, and why the container may be an aside.
    containers: list[tuple[str, int, int]] = [("", 0, 0)]
    opened: list[tuple[str, int, bool]] = [("", 0, False)]
    found: list[tuple[int, str]] = []
    parts: list[str] = []
    at = 0

    def flush() -> None:
        words = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if words:
            found.append((opened[-1][1], words))

    while token := _TOKEN.search(page, at):
        parts.append(page[at : token.start()])
        at = token.end()
        name = (token[2] or "").lower()
        if name in _BLOCKS:
            flush()
        elif name == "br":
            parts.append(" ")
        if token[1]:
            if name in _CONTAINERS and any(name == tag for tag, _, _ in opened):
                while opened.pop()[0] != name:
                    pass
        elif name in _RAW:
            if not token[3].endswith("/"):
                close = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
                at = close.end() if close else len(page)
        elif name in _CONTAINERS:
            names = " ".join(filter(None, (x for m in _NAMES.finditer(token[3]) for x in m.groups())))
            if opened[-1][0] == "head" and name == "body":
                opened.pop()
            _, parent, in_article = opened[-1]
            kind = _aside_kind(name, names, in_article)
            containers.append((f"{containers[parent][0]}/{name}.{re.sub(r'[0-9/]+', '0', names)}", parent, kind))
            opened.append((name, len(containers) - 1, in_article or name in ("article", "main")))
            found.append((len(containers) - 1, ""))
    parts.append(page[at:])
    flush()

    # Text in each container, without that of asides and of threads of comments in it.
    held = [0] * len(containers)
    for k, words in found:
        held[k] += len(words)
    for k in range(len(containers) - 1, 0, -1):
        _, parent, kind = containers[k]
        if kind not in (_CERTAIN, _COMMENTS):
            held[parent] += held[k]
    aside = [False] * len(containers)
    for k, (_, parent, kind) in enumerate(containers):
        small = held[k] <= held[0] if kind == _COMMENTS else 2 * held[k] <= held[0]
        aside[k] = aside[parent] or kind == _CERTAIN or (kind != 0 and small)
    for k, words in found:
        if not aside[k]:
            yield containers[k][0], words


def _aside_kind(name: str, names: str, in_article: bool) -> int:
    """Why a container may be an aside, or 0. The header of an article or main part has its title and is none."""
    if name in ("html", "body", "main", "article"):
        return 0
    if in_article:
        names = re.sub(r"(?<![a-z])header(?![a-z])", "", names, flags=re.I)
    if name in _ASIDE and name != "form" and not (name == "header" and in_article):
        return _CERTAIN
    if _THREAD.search(names):
        return _COMMENTS
    return _NAMED if name == "form" or _ASIDE_NAMES.search(names) else 0


def _within(path: str, token: str) -> bool:
    return path == token or path.startswith(f"{token}/")


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Template tokens of each host, and of all hosts under a null one: pages, occurrence vector and text within.

    ``low`` and ``high`` are the least and greatest mark of a page's text directly in the token, 0 for no text.
    """
    for batch in batches:
        found: dict[tuple, list[int]] = {}
        for host, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            chars, seen, own = Counter(), Counter(), defaultdict(list)
            for path, words in blocks(page or ""):
                seen[path] += not words
                if words:
                    own[path].append(words)
                for cut in [m.start() for m in re.finditer("/", path)] + [len(path)]:
                    chars[path[:cut]] += len(words)
            mark = blake2b((page or "").encode(), digest_size=6).digest()
            for token, n in chars.items():
                times = int.from_bytes(blake2b(mark + str(seen[token] or 1).encode(), digest_size=5).digest())
                direct = int.from_bytes(blake2b("\n".join(own[token]).encode(), digest_size=5).digest()) + 1 if token in own else 0
                for key in {(host, token), (None, token)}:
                    total = found.setdefault(key, [0, 0, 0, direct, direct])
                    total[0] += 1
                    total[1] += times
                    total[2] += n
                    total[3] = min(total[3], direct)
                    total[4] = max(total[4], direct)
        hosts, tokens = zip(*found) if found else ((), ())
        columns = list(zip(*found.values())) or [()] * 5
        yield pa.record_batch(
            [pa.array(hosts, pa.string()), pa.array(tokens, pa.string()), *(pa.array(c, pa.int64()) for c in columns)],
            ["host", "token", "pages", "vector", "chars", "low", "high"],
        )


def content_tokens(pages: DataFrame) -> DataFrame:
    """``(host, content)``: the token whose slots hold each host's articles; the null host stands for all pages."""
    sums = [F.sum(name).alias(name) for name in ("pages", "vector", "chars")]
    tokens = pages.mapInArrow(_tokens, "host string, token string, pages long, vector long, chars long, low long, high long")
    tokens = tokens.groupBy("host", "token").agg(*sums, F.min("low").alias("low"), F.max("high").alias("high"))
    # Tokens with equal occurrence vectors form a class; each path's outer tokens come with it.
    classes = tokens.groupBy("host", "vector").agg(
        F.max("pages").alias("pages"), F.collect_list(F.struct("token", "chars")).alias("tokens")
    )
    whole = tokens.where("token = ''").select(F.col("host").alias("of"), F.col("pages").alias("all"), F.col("chars").alias("total"))
    valid = classes.join(whole, F.col("host").eqNullSafe(F.col("of"))).where(f"pages >= {SUPPORT} * all and (all > 1 or host is null)")
    inner = valid.select("host", "total", F.inline("tokens")).where(f"chars > {MOST} * total")
    inner = inner.groupBy("host").agg(F.max_by("token", F.length("token")).alias("token"))
    # The paths of all text that differs between pages begin like the first and the last of them in order.
    steps = F.split("token", "/")
    differing = tokens.join(whole, F.col("host").eqNullSafe(F.col("of"))).where("low <> high or (high > 0 and pages < all)")
    spread = differing.groupBy("of").agg(F.min(steps).alias("first"), F.max(steps).alias("last"))
    parted = F.array_position(F.zip_with("first", "last", lambda a, b: a.eqNullSafe(b)), F.lit(False)).cast("int")
    around = F.array_join(F.when(parted > 0, F.slice("first", 1, parted - 1)).otherwise(F.col("first")), "/")
    article = F.regexp_extract("token", r"^.*?/(?:article|main)\.[^/]*", 0)
    content = F.when(article != "", article).otherwise(F.coalesce(around, F.lit("")))
    return inner.join(spread, F.col("host").eqNullSafe(F.col("of")), "left").select("host", content.alias("content"))


def main_text(pages: DataFrame, url: str = "url", column: str = "html") -> DataFrame:
    """``pages`` with ``text``: the article's blocks in page order, joined by an empty line.

    Character references are decoded, and white space within a block is one space.
    A null or empty page has an empty text; a null url counts as a host of its own.
    A page without its host's content token gives all its text that is no menu,
    notice or other aside. Other columns pass through unchanged.
    """
    names = pages.columns
    frame = text.numbered(pages)
    host = F.coalesce(F.expr(f"try_parse_url(c{names.index(url)}, 'HOST')"), F.lit(""))
    page = f"c{names.index(column)}"
    known = content_tokens(frame.select(host.alias("host"), F.col(page).alias("html"))).checkpoint()
    common = known.where("host is null").select("content").first()
    common = common[0] if common else ""
    known = sent_if_small(known.where("host is not null"), SMALL_HOSTS)
    placed = frame.withColumn("of", host).join(known, F.col("of") == F.col("host"), "left").select(*frame.columns, "content")
    at, width = names.index(column), len(names)
    schema = frame.select("*", F.lit("").alias("text")).schema

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value, content in zip(batch.column(at).to_pylist(), batch.column(width).to_pylist()):
                all_blocks = [block for block in blocks(value or "") if block[1]]
                inside = [words for path, words in all_blocks if _within(path, content or common)]
                found.append("\n\n".join(inside or [words for _, words in all_blocks]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:width], pa.array(found, pa.string())], schema.names)

    return placed.mapInArrow(extract, schema).toDF(*names, "text")
