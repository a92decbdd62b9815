"""Find secrets in texts through a trigram index.

Each rule is a regular expression. The strings that every match must hold give a
Boolean query over trigrams: all trigrams of one of the possible strings. The index
lists, for each trigram that some query asks for, the documents holding it; joining
the lists of a document tells which rules can match there. Only those are run on the
text. A rule without mandatory trigrams runs on every text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from re import _constants as node
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``pattern``: a regular expression that Java and Python read alike. Matches whose
    group ``group`` has fewer than ``least`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: What stands between the lines of a key: line ends, also written as \n, indents, quotes.
GAP = r"""(?:\\[nr]|[\s"'`>#*|,;./+=\\])*+"""
#: A private key up to its END line. Where that is missing, all lines of the key: long runs,
#: and a short one if it ends its line or holds more than letters.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----(?:"
    r"(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END [A-Z ]{0,40}PRIVATE KEY-----|"
    rf"(?:{GAP}(?:Proc-Type|DEK-Info): ?[A-Za-z0-9,-]++)*+(?:{GAP}[A-Za-z0-9+/=]{{20,}}+)*+"
    rf"""(?:(?<!=){GAP}(?:[A-Za-z0-9+/=]++(?=[^\S\r\n]*(?:[\r\n"'\\]|$))|(?=[A-Za-z]*[0-9+/=])[A-Za-z0-9+/=]++))?)"""
)

RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    # A run shorter than the limit can't hold a longer one, so the limit stands in the pattern.
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", PRIVATE_KEY),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]{20,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)

#: More possible strings than these are taken as "anything".
MOST_STRINGS = 64


def _strings(items) -> set[str] | None:
    """All strings that a part of a pattern can match, or None if they are too many."""
    found = {""}
    for kind, value in items:
        if kind is node.LITERAL:
            options = {chr(value)}
        elif kind is node.IN and all(k is node.LITERAL for k, _ in value):
            options = {chr(v) for _, v in value}
        elif kind is node.SUBPATTERN:
            options = _strings(value[3])
        elif kind is node.BRANCH:
            branches = [_strings(b) for b in value[1]]
            options = None if None in branches else set().union(*branches)
        elif kind is node.MAX_REPEAT and value[1] <= 2:
            once = _strings(value[2])
            options = None if once is None else {"".join(p) for n in range(value[0], value[1] + 1) for p in product(once, repeat=n)}
        else:
            options = None
        if options is None or len(found) * len(options) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in options}
    return found


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """What any matching text holds, in lower case: for each entry of the list, all
    trigrams of one of its sets. An empty list asks for nothing."""
    runs, run = [], []
    for item in [*_parser.parse(pattern), None]:
        if item and _strings([*run, item]) is not None:
            run.append(item)
            continue
        runs.append(_strings(run))
        run = [item] if item and _strings([item]) is not None else []
    if run:
        runs.append(_strings(run))
    asked = []
    for strings in runs:
        sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in map(str.lower, strings)}
        if frozenset() not in sets:
            asked.append(sorted((s for s in sets if not any(o < s for o in sets)), key=sorted))
    return asked


def trigram_postings(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """The index: rows (trigram, id) for the documents (id, text) that hold a trigram in any case."""
    wanted = F.array(*map(F.lit, trigrams))
    held = F.transform(F.array(F.lower("text")), lambda text: F.filter(wanted, lambda t: F.contains(text, t)))[0]
    return docs.where("text is not null").select(F.explode(held).alias("trigram"), "id")


def rule_candidates(postings: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows (id, kinds): the rules whose queries the joined postings of a document meet."""
    held = postings.groupBy("id").agg(F.collect_set("trigram").alias("held"))

    def all_in(trigrams: frozenset[str]) -> Column:
        need = F.array(*map(F.lit, sorted(trigrams)))
        return F.size(F.array_except(need, "held")) == 0

    def met(rule: Rule) -> Column:
        query = F.lit(True)
        for choices in trigram_query(rule.pattern):
            one = F.lit(False)
            for trigrams in choices:
                one = one | all_in(trigrams)
            query = query & one
        return query

    kinds = F.array_compact(F.array(*[F.when(met(r), F.lit(r.kind)) for r in rules]))
    return held.select("id", kinds.alias("kinds")).where(F.size("kinds") > 0)


SPANS = "array<struct<start:int,order:int,kind:string,end:int>>"


def _matches(text: Column, rule: Rule, order: int) -> Column:
    """Spans (start, order, kind, end) of a rule, counted in code points.

    The text between matches and the matches themselves add up to the places.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )

    def add(found: Column, part: Column) -> Column:
        start = found["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), end.alias("end")))
        good = F.length(part["value"]) >= rule.least
        spans = F.when(good, F.concat(found["spans"], span)).otherwise(found["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.when(text.rlike(rule.pattern), F.aggregate(parts, first, add)["spans"])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with a column ``secrets``: spans (start, order, kind, end) by start, then in
    the order of the rules. Places are code points, the end is exclusive.

    Null and empty texts have no secrets. Rows that repeat an id, and rows without one,
    are scanned like any other. Other columns stay; one named ``secrets`` is replaced.
    """
    indexed = [r for r in rules if trigram_query(r.pattern)]
    trigrams = sorted({t for r in indexed for choices in trigram_query(r.pattern) for s in choices for t in s})
    keyed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    candidates = rule_candidates(trigram_postings(keyed, trigrams), indexed)
    # As one struct, the columns can't clash with those of the candidates.
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns if c.lower() != "secrets"]).alias("row"))
    text = F.col("row")[text_col]
    asked = rows.join(candidates, F.col("row")[id_col].eqNullSafe(F.col("id")), "left")
    spans = [F.when(F.array_contains("kinds", r.kind), _matches(text, r, i)) if r in indexed else _matches(text, r, i) for i, r in enumerate(rules)]
    found = F.array_sort(F.flatten(F.array(*[F.coalesce(s, F.array().cast(SPANS)) for s in spans])))
    return asked.select("row", found.alias("secrets")).select("row.*", "secrets")


def redact(text: str, secrets: str, mark: str = "[SECRET]") -> Column:
    """The text with each span, or run of overlapping spans, replaced by ``mark``."""

    def cut(done: Column, span: Column) -> Column:
        gap = F.substring(F.col(text), done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        new = span["start"] >= done["at"]
        out = F.when(new, F.concat(done["out"], gap, F.lit(mark))).otherwise(done["out"])
        return F.struct(out.alias("out"), F.greatest(done["at"], span["end"]).alias("at"))

    done = F.aggregate(secrets, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), cut)
    rest = F.substring(F.col(text), done["at"] + 1, F.length(text))
    return F.when(F.size(secrets) > 0, F.concat(done["out"], rest)).otherwise(F.col(text))


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
