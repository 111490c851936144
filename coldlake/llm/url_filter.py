"""Allow or block pages by URL, including aliases of blocked pages.

Rules classify the URLs they match. Redirects and canonical links define groups of aliases, computed
as connected components, and a block on any URL propagates to its aliases that match no rule. An
explicit allow takes precedence: the URL stays allowed and blocks do not propagate through it, so a
login page that many sites redirect to does not connect those sites. Everything runs in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldlake.functions.evaluation import evaluate_once
from coldlake.llm.components import connected_components
from coldlake.llm.rows import pack_columns, unpack_columns
from coldlake.llm.text import ascii_lower
from coldlake.llm.urls import address_of, url_host, url_path, resolve_url
from coldlake.operators.joins import lookup_join
from coldlake.runtime import materialize, materialize_result

ALLOW, BLOCK = "allow", "block"

# Also match comments and scripts so that tags inside them are skipped.
_HEAD_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)


def classify_urls(
    pages_df: DataFrame, rules_df: DataFrame, links_df: DataFrame
) -> DataFrame:
    """Add a ``verdict``, allow or block, for the ``url`` of each row.

    Args:
        pages_df: ``url`` and any other columns. Omit wide columns, as they may be shuffled.
        rules_df: ``host``, ``path`` and ``verdict``. A rule matches URLs on its host or any
            subdomain by path prefix. The longest rule wins, and allow wins ties. Rules with a
            null field or an unknown verdict are ignored.
        links_df: ``source`` and ``target`` URLs, from ``extract_page_links`` or a crawler's
            redirect log. Neither URL needs to appear in ``pages_df``.

    Added columns, which replace any of the same name:
        host, path: The URL parts that rules are matched against.
        rule: The host and path of the winning rule, or null.
        verdict: The winning rule's verdict. Without one, block if an alias is blocked, else allow.
        blocked_alias: The lexicographically smallest blocked alias, if the block was propagated.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Duplicate rows,
    rules and links do not affect verdicts, links with a null source or target are ignored, and any
    input may be empty.
    """

    def compute_verdicts() -> DataFrame:
        edges_df = materialize(links_df.select("source", "target").dropna().distinct())
        linked_urls_df = edges_df.select(F.explode(F.array("source", "target")))
        urls_df = materialize(
            pages_df.select("url").union(linked_urls_df).dropna().distinct()
        )
        url_rules_df = materialize(
            urls_df.join(
                _best_matching_rules(urls_df, rules_df), "url", "left"
            ).withColumn("address", address_of(F.col("url")))
        )
        aliases_df = _blocked_aliases(url_rules_df, edges_df)
        return (
            url_rules_df.filter("rule IS NOT NULL")
            .drop("address")
            .unionByName(aliases_df, True)
        )

    verdicts_df = materialize_result(pages_df.sparkSession, compute_verdicts)
    return unpack_columns(
        lookup_join(pack_columns(pages_df, "url"), verdicts_df, ["url"], "left"),
        host=url_host(F.col("url")),
        path=url_path(F.col("url")),
        rule=F.col("rule"),
        verdict=F.coalesce("verdict", F.lit(ALLOW)),
        blocked_alias=F.col("blocked_alias"),
    )


def extract_page_links(pages_df: DataFrame) -> DataFrame:
    """Extract canonical links and meta refresh redirects as ``source`` and ``target`` URLs.

    Searches the full ``html`` of each row. Rows with a null ``html`` or ``url`` produce no links.
    """
    tag = F.col("tag")
    is_refresh = _extract_attribute("http-equiv").rlike(r"(?i)\Arefresh\z")
    is_canonical = _extract_attribute("rel").rlike(r"(?i)(?<!\S)canonical(?!\S)")
    redirect_url = F.regexp_extract(
        _extract_attribute("content"), r"""(?i)[;,]\s*url\s*=\s*['"]?([^'"]*)""", 1
    )
    reference = F.when(
        tag.ilike("link%") & is_canonical, _extract_attribute("href")
    ).when(tag.ilike("meta%") & is_refresh, redirect_url)
    unescaped = F.trim(F.replace(reference, F.lit("&amp;"), F.lit("&")))
    return (
        pages_df.select(
            "url",
            F.explode(F.regexp_extract_all("html", F.lit(_HEAD_TAG_PATTERN))).alias(
                "tag"
            ),
        )
        .filter(tag.rlike("(?i)canonical|refresh"))
        .select("url", evaluate_once(unescaped).alias("reference"))
        .filter("url IS NOT NULL AND reference != ''")
        .select(
            F.col("url").alias("source"), resolve_url(F.col("reference"), F.col("url"))
        )
        .toDF("source", "target")
    )


def _extract_attribute(name: str) -> Column:
    value = F.regexp_extract("tag", rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S+)""", 1)
    return F.regexp_replace(value, r"""\A["']|["']\z""", "")


def _best_matching_rules(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return the winning ``rule`` and its ``verdict`` for each ``url`` that matches a rule.

    Each URL is looked up by its host and parent domains, with its path truncated to each prefix
    length used by that domain's rules. Even a domain with a million rules therefore needs only a
    few lookups per page.
    """
    valid_rules_df = materialize(
        rules_df.filter(F.col("verdict").isin(ALLOW, BLOCK))
        .groupBy(
            ascii_lower(F.col("host")).alias("domain"), F.col("path").alias("prefix")
        )
        .agg(F.min("verdict").alias("verdict"))
        .filter("domain != '' AND prefix IS NOT NULL")
    )
    max_labels = (
        valid_rules_df.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    )
    prefix_lengths = F.collect_set(F.length("prefix")).alias("cuts")
    prefix_lengths_df = materialize(
        valid_rules_df.groupBy("domain").agg(prefix_lengths)
    )
    domains = [
        F.substring_index("host", ".", -n_labels)
        for n_labels in range(1, max_labels + 1)
    ]
    url_domains_df = urls_df.select(
        "url", evaluate_once(url_host(F.col("url"))).alias("host")
    ).select("url", F.explode(F.array_distinct(F.array(*domains))).alias("domain"))
    candidates_df = (
        lookup_join(url_domains_df, prefix_lengths_df, ["domain"], "inner")
        .withColumn("path", url_path(F.col("url")))
        .withColumn("cut", F.explode("cuts"))
        .select("url", "domain", F.left("path", "cut").alias("prefix"))
    )
    rule = F.concat("domain", "prefix").alias("rule")
    return (
        lookup_join(candidates_df, valid_rules_df, ["domain", "prefix"], "inner")
        .groupBy("url")
        .agg(F.min(F.struct(-F.length(rule), "verdict", rule)).alias("best"))
        .select("url", "best.rule", "best.verdict")
    )


def _blocked_aliases(url_rules_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return ``url``, ``verdict`` and ``blocked_alias`` for unmatched aliases of blocked URLs."""
    allowed_df = materialize(
        url_rules_df.filter(F.col("verdict") == ALLOW).select("url", "verdict")
    )
    for url_col in ("source", "target"):
        flagged_df = lookup_join(
            edges_df, allowed_df.withColumnRenamed("url", url_col), [url_col], "left"
        )
        edges_df = flagged_df.filter("verdict IS NULL").drop("verdict")
    normalized_edges_df = edges_df.select(
        *(address_of(F.col(url_col)).alias(url_col) for url_col in edges_df.columns)
    )
    components_df = connected_components(
        materialize(normalized_edges_df)
    ).withColumnRenamed("node", "address")

    blockable_df = url_rules_df.filter(~F.col("verdict").eqNullSafe(ALLOW))
    url_components_df = materialize(
        lookup_join(blockable_df, components_df, ["address"], "left").select(
            "url", "verdict", F.coalesce("component", "address").alias("component")
        )
    )
    blocked_df = materialize(
        url_components_df.filter(F.col("verdict") == BLOCK)
        .groupBy("component")
        .agg(F.min("url").alias("blocked_alias"))
    )
    return lookup_join(
        url_components_df.filter("verdict IS NULL"), blocked_df, ["component"], "inner"
    ).select("url", F.lit(BLOCK).alias("verdict"), "blocked_alias")
