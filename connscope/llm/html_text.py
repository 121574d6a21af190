"""Main text of web pages: markup zones and token runs that a host repeats.

Markup settles most of a page.  Menus, headers, footers, adverts, notices,
forms, scripts, comments and the like are named by their elements, roles or
classes, and an ``article`` or ``main`` element holds the text itself, whatever
it has in common with other pages.

Pages without such an element still hold boilerplate that nothing names.  The
pages of a host share it: runs of tokens are counted by digest over all pages
of the host, those that occur on distinct pages are removed, and what is left
is the page's text.
"""

from __future__ import annotations

import html as references
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connscope.llm.common import settled

#: Tokens from which a repeated run is boilerplate.
RUN_TOKENS = 6

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+[^>]*)>|<[!?][^>]*>", re.S
)
NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

# Elements whose content is text to no parser, elements without content, and elements that stand on lines of their own.
RAW = {"script", "style", "title", "textarea", "template", "noscript", "iframe", "svg", "select"}
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements, and words in classes, ids and roles, that name what surrounds an article.
CHROME = {"nav", "footer", "aside", "form", "menu", "dialog", "button"}
CHROME_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsored sponsor promo banner cookie cookies consent notice notices nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar footer masthead popup modal newsletter subscribe share sharing social related "
    "recommended comment comments disqus reply replies complementary contentinfo search pagination pager".split()
)
HEADER_WORDS = {"header", "topbar"}
# Words that names of page furniture have besides, as in "related-posts".
PART_WORDS = set("area article bar block box button buttons container entry form icons item items link links list page post posts section signup site slot unit widget wrapper".split())
# Reader comments go even where only an id names them, unless it is a heading's or a single paragraph's.
COMMENT_WORDS = {"comment", "comments", "disqus", "reply", "replies"}
COMMENT_PARTS = PART_WORDS | set("author body content count head header footer meta reader readers text thread title top user users".split())
HOLDERS = {"div", "section", "ul", "ol", "li", "dl", "table", "details"}


def is_comment(name: str) -> bool:
    """Whether a whole name says nothing but reader comments, as "user-comments" and "comment-17" do."""
    words = set(re.findall(r"[^\W\d_]+", name))
    return bool(words & COMMENT_WORDS) and words <= COMMENT_WORDS | COMMENT_PARTS


def is_furniture(name: str) -> bool:
    """Whether a whole class or role name says nothing but page furniture, unlike "notice-periods"."""
    words = set(re.findall(r"[^\W_]+", name))
    return bool(words & CHROME_WORDS) and words <= CHROME_WORDS | PART_WORDS


def page_blocks(page: str) -> tuple[list[str], bool]:
    """The page's blocks of text in order, and whether an article or main element holds them."""
    article, body, words = [], [], []
    within = skipped = at = 0
    skipping = ""

    def close() -> None:
        text = " ".join(references.unescape("".join(words)).split())
        if text:
            (article if within else body).append(text)
        words.clear()

    while True:
        m = TOKEN.search(page, at)
        if not skipping:
            words.append(page[at : m.start() if m else len(page)])
        if not m:
            break
        at, name = m.end(), (m[2] or "").lower()
        if not name:
            continue
        if skipping:
            # Inside something that is left out, only its own kind of element matters.
            if name == skipping and name not in EMPTY:
                skipped += -1 if m[1] else 0 if m[3].endswith("/") else 1
                if not skipped:
                    skipping = ""
            continue
        if name == "br":
            words.append(" ")
        if name in BLOCKS or name in CHROME:
            close()
        if m[1]:
            if name in ("article", "main") and within:
                within -= 1
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        named = [(kind.lower(), "".join(value).lower()) for kind, *value in NAMED.findall(m[3])] if m[3] else []
        if within:
            # Sections and headings of an article often have ids and classes made from their titles.
            chrome = any(is_furniture(n) for kind, value in named if kind != "id" for n in value.split())
            chrome = chrome or name in HOLDERS and any(is_comment(n) for _, value in named for n in value.split())
        else:
            labels = {w for _, value in named for w in re.findall(r"[a-z]+", value)}
            chrome = name == "header" or labels & (CHROME_WORDS | HEADER_WORDS)
        if name not in ("html", "body", "article", "main", *EMPTY) and (name in CHROME or chrome):
            close()
            skipping, skipped = name, 1
        elif name in ("article", "main"):
            within += 1
    close()
    return (article, True) if article else (body, False)


def run_digests(host: str, tokens: list[str]) -> list[int]:
    """Digests of all runs of ``RUN_TOKENS`` tokens, each host's its own, as signed numbers."""
    import xxhash

    seed = xxhash.xxh64_intdigest(host)
    runs = (" ".join(tokens[k : k + RUN_TOKENS]) for k in range(len(tokens) - RUN_TOKENS + 1))
    return [(xxhash.xxh64_intdigest(run, seed) ^ 1 << 63) - (1 << 63) for run in runs]


def without_runs(host: str, blocks: list[str], repeated: set[int]) -> str:
    """The blocks' text less every token that a repeated run covers."""
    kept = []
    for block in blocks:
        tokens, clear = block.split(), 0
        left = []
        digests = run_digests(host, tokens)
        for k, token in enumerate(tokens):
            if k < len(digests) and digests[k] in repeated:
                clear = k + RUN_TOKENS
            if k >= clear:
                left.append(token)
        if left:
            kept.append(" ".join(left))
    return "\n".join(kept)


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages(page_id, url, html)``.

    Blocks are joined by line breaks, white space within a block is one space.
    A null or empty page has an empty text; pages with a null url are taken as
    one host.  Rows that repeat an id are pages of their own.  Extra columns
    are ignored; an empty table gives no rows.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    marked = F.col("html").rlike(r"(?i)<(article|main)[\s>]")

    @F.pandas_udf("string")
    def joined(pages: pd.Series) -> pd.Series:
        return pd.Series(["\n".join(page_blocks(p)[0]) for p in pages], dtype=object)

    @F.pandas_udf("array<string>")
    def blocks(pages: pd.Series) -> pd.Series:
        return pd.Series([page_blocks(p)[0] for p in pages], dtype=object)

    @F.pandas_udf("array<long>")
    def runs(hosts: pd.Series, pages: pd.Series) -> pd.Series:
        return pd.Series([list({d for b in page for d in run_digests(host, b.split())}) for host, page in zip(hosts, pages)], dtype=object)

    @F.pandas_udf("string")
    def cut(hosts: pd.Series, pages: pd.Series, repeated: pd.Series) -> pd.Series:
        return pd.Series([without_runs(h, p, set() if r is None else set(r)) for h, p, r in zip(hosts, pages, repeated)], dtype=object)

    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1)), F.lit(""))
    plain = settled(
        rows.where(~marked).select("page_id", "url", host.alias("host"), blocks("html").alias("blocks")).withColumn("page", F.xxhash64("host", "blocks"))
    )
    # Copies of a whole page are one page; else each would make the other boilerplate.
    held = plain.select("page", F.explode(runs("host", "blocks")).alias("run"))
    repeated = held.groupBy("run").agg(F.min("page").alias("low"), F.max("page").alias("high")).where("low < high").select("run")
    gone = held.join(repeated, "run").groupBy("page").agg(F.collect_set("run").alias("runs"))
    unmarked = plain.join(gone, "page", "left").select("page_id", "url", cut("host", "blocks", "runs").alias("text"))
    return rows.where(marked).select("page_id", "url", joined("html").alias("text")).unionByName(unmarked)
