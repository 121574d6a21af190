"""Parse the free-form platform text into language, framework and JVM vendor.

Each driver family has one rule.  A rule either succeeds and sets its
fields, or fails and sets none of them: every field is gated on the rule's
single validity condition, so a short or malformed text can never leak a
partial value.  All of it is native column expressions, evaluated inside
whole-stage code generation.

Rules (pieces are numbered from 0):

* Python: split on ``|``; ``lver`` is piece 0 without ``.final.<digit>`` /
  ``.candidate.<digit>`` and without spaces; ``fr`` is piece 1 without
  spaces when there is one.
* Node.js: remove every ``Node.js v``; ``lver`` is the text before the
  first comma.
* Go: ``lver`` is the text with every ``go`` removed.
* Java: split on ``/``; ``prov`` is piece 1 and ``lver`` piece 2 (three
  pieces needed).  The Scala driver splits on ``/`` or ``|``: ``lver`` is
  piece 2 and ``lver_scala`` piece 4 (five pieces needed), ``prov`` still
  comes from the ``/`` split.
* Ruby: split on ``,``; if the text contains the object-mapper token, ``fr``
  is piece 0 and ``lver`` piece 1, untrimmed (two pieces needed); otherwise
  ``lver`` is piece 0.
* Perl: split on a single space; ``lver`` is piece 1 with every ``v``
  removed (two pieces needed).
* C#: the framework is the first match of an optional character followed by
  one or more ASCII words each followed by a space, right-trimmed;
  ``fr_version`` is the text left after removing every match, up to the
  first space.  No match fails.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from connscope import vocab
from connscope.functions.apps import in_names

# Python's ".final.N" / ".candidate.N" release suffixes; \p{Nd} is any decimal digit.
PYTHON_SUFFIX_PATTERN = r"\.(final|candidate)\.\p{Nd}"
# One optional character (any but a newline), then one or more ASCII words
# each followed by a space.
CSHARP_FRAMEWORK_PATTERN = "[^\\n]?([a-zA-Z]+ )+"
NODE_PREFIX = "Node.js v"
GO_TOKEN = "go"
RUBY_MAPPER_TOKEN = "docuid"


@dataclass(frozen=True)
class Profile:
    """Which driver names each rule applies to."""

    python: tuple
    node: tuple = vocab.NODE
    go: tuple = vocab.GO
    java: tuple = vocab.JAVA
    scala: str = vocab.SCALA_DRIVER
    ruby: tuple = vocab.RUBY
    perl: tuple = vocab.PERL
    csharp: tuple = vocab.CSHARP

    def parsed_names(self) -> tuple:
        return self.python + self.node + self.go + self.java + self.ruby + self.perl + self.csharp


# The monthly reports parse all three Python names; the daily tables leave
# the object-mapper one unparsed.
MONTHLY = Profile(python=vocab.PYTHON)
DAILY = Profile(python=tuple(n for n in vocab.PYTHON if n != vocab.PYTHON_ODM))
PROFILES = {"monthly": MONTHLY, "daily": DAILY}


def _profile(profile) -> Profile:
    return PROFILES[profile] if isinstance(profile, str) else profile


def _strip(c: Column, s: str) -> Column:
    return F.replace(c, F.lit(s), F.lit(""))


def parse_platform(d: Column, p: Column, profile="monthly") -> dict[str, Column]:
    """Columns ``lver lver_scala fr fr_version prov`` plus ``parsed``.

    ``parsed`` is True when a rule applies and succeeds, False when a rule
    applies but the text is NULL or unmet, and NULL for drivers no rule
    covers.
    """
    pr = _profile(profile)
    is_py, is_node, is_go = in_names(d, pr.python), in_names(d, pr.node), in_names(d, pr.go)
    is_java, is_scala = in_names(d, pr.java), F.coalesce(d == pr.scala, F.lit(False))
    is_ruby, is_perl, is_cs = in_names(d, pr.ruby), in_names(d, pr.perl), in_names(d, pr.csharp)

    py = F.split(p, "[|]")
    slash = F.split(p, "/")
    slash_or_pipe = F.split(p, "[/|]")
    comma = F.split(p, ",")
    space = F.split(p, " ")
    mapper = p.contains(RUBY_MAPPER_TOKEN)

    ok_java = F.when(is_scala, (F.size(slash_or_pipe) >= 5) & (F.size(slash) >= 2)).otherwise(F.size(slash) >= 3)
    ok_ruby = ~mapper | (F.size(comma) >= 2)
    ok = (
        F.when(p.isNull(), F.lit(False))
        .when(is_py | is_node | is_go, F.lit(True))
        .when(is_java, ok_java)
        .when(is_ruby, ok_ruby)
        .when(is_perl, F.size(space) >= 2)
        .when(is_cs, p.rlike(CSHARP_FRAMEWORK_PATTERN))
    )
    applies = is_py | is_node | is_go | is_java | is_ruby | is_perl | is_cs
    parsed = F.when(applies, F.coalesce(ok, F.lit(False)))
    good = F.coalesce(parsed, F.lit(False))

    lver = (
        F.when(is_py, _strip(F.regexp_replace(F.get(py, 0), PYTHON_SUFFIX_PATTERN, ""), " "))
        .when(is_node, F.substring_index(_strip(p, NODE_PREFIX), ",", 1))
        .when(is_go, _strip(p, GO_TOKEN))
        .when(is_scala, F.get(slash_or_pipe, 2))
        .when(is_java, F.get(slash, 2))
        .when(is_ruby, F.when(mapper, F.get(comma, 1)).otherwise(F.get(comma, 0)))
        .when(is_perl, _strip(F.get(space, 1), "v"))
    )
    lver_scala = F.when(is_scala, F.get(slash_or_pipe, 4))
    fr = (
        F.when(is_py, F.when(F.size(py) > 1, _strip(F.get(py, 1), " ")))
        .when(is_ruby, F.when(mapper, F.get(comma, 0)))
        .when(is_cs, F.rtrim(F.regexp_extract(p, CSHARP_FRAMEWORK_PATTERN, 0)))
    )
    fr_version = F.when(
        is_cs, F.substring_index(F.regexp_replace(p, CSHARP_FRAMEWORK_PATTERN, ""), " ", 1)
    )
    prov = F.when(is_java, F.get(slash, 1))

    out = {
        "lver": lver,
        "lver_scala": lver_scala,
        "fr": fr,
        "fr_version": fr_version,
        "prov": prov,
    }
    out = {k: F.when(good, v).cast("string").alias(k) for k, v in out.items()}
    out["parsed"] = parsed.alias("parsed")
    return out
