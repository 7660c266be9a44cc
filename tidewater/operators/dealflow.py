"""Deal-flow sheets: cleaning spreadsheet exports and resolving investor mentions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import clean_text

# Investor sector lists (exact text after cleaning) and the canonical sector
# each maps to; any other list maps to NULL.
SECTOR_FOCUS = {
    "NbS, ARR, REDD+": "ARR/REDD+",
    "ARR, REDD+, NbS": "ARR/REDD+",
    "ARR, AWD": "ARR/Agriculture",
    "Agriculture, Restoration, Agroforestry": "Agriculture/Agroforestry",
    "ARR, Mangroves, Community projects": "ARR/Blue Carbon",
    "Large-scale NbS, Timber, Infrastructure": "Large-scale NbS",
    "Early-stage ARR, Agroforestry": "Early-stage ARR",
    "Methane mitigation, ARR, Tech pilots": "Methane/Tech",
    "NbS, Biochar, Blended structures": "Biochar/Blended Finance",
    "Rural development, AGRI, Smallholder": "Agriculture/Smallholder",
    "Mangroves, Coastal NbS": "Blue Carbon",
    "Timber, Large ARR, Carbon Removal": "Timber/ARR",
}

# Project types as typed in the developer sheet and the canonical type each
# becomes; any other type is kept as it is.
PROJECT_TYPES = {
    "ARR": "Afforestation/Reforestation",
    "AWD (rice)": "Alternative Wetting&Drying",
    "Methane Leak Repair": "Methane Reduction",
    "Biochar pilot": "Biochar",
    "Mangrove Restoration": "Blue Carbon",
    "Afforestation / ARR": "Afforestation/Reforestation",
    "ARR + Timber": "Afforestation/Reforestation",
    "ARR (smallholder)": "Afforestation/Reforestation",
    "Afforestation / Agroforestry": "Agroforestry",
    "Urban Afforestation": "Urban Forestry",
}

# Project country and the region it belongs to; any other country has no region.
COUNTRY_REGIONS = {
    "Brazil": "Latin America",
    "Peru": "Latin America",
    "Colombia": "Latin America",
    "Philippines": "Asia",
    "Vietnam": "Asia",
    "India": "Asia",
    "Indonesia": "Asia",
    "Nepal": "Asia",
    "Kazakhstan": "Asia",
    "Mongolia": "Asia",
    "Senegal": "Africa",
}

DEVELOPER_COLUMNS = [
    "DeveloperID", "ProjectID", "DeveloperName", "AlternateNames", "Country", "ProjectType", "Status", "Hectares",
    "EstimatedAnnualCredits", "LandTenure", "FPICStatus", "PrimaryContactName", "PrimaryContactEmail",
    "LastContactSnippet", "DocumentsNotes",
]

INVESTOR_COLUMNS = [
    "InvestorID", "FundName", "RegionFocus", "TicketSizeCurrency", "TicketSizeMin", "TicketSizeMax", "SectorFocus",
    "PreferredStructures", "Restrictions", "PrimaryContactName", "PrimaryContactEmail", "InvestmentMandateText",
    "PriorInteractions", "Notes",
]


def recode(c: Column, mapping: dict[str, str]) -> Column:
    """Dictionary lookup as a literal map (evaluated in the JVM, no join);
    unmatched values become NULL."""
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.element_at(lookup, c)


def parse_number(c: Column, strip_commas: bool = False) -> Column:
    """Text to double; unparseable text (and NaN) becomes NULL.  Thousands
    commas are removed only when asked."""
    text = F.regexp_replace(c, ",", "") if strip_commas else c
    v = text.try_cast("double")
    return F.when(F.isnan(v), None).otherwise(v)


def tidy_sheet(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows whose every column is NULL or blank, then clean every column's text."""
    blank = [F.coalesce(clean_text(F.col(c)) == "", F.lit(True)) for c in columns]
    all_blank = blank[0]
    for b in blank[1:]:
        all_blank = all_blank & b
    return df.where(~all_blank).select(*[clean_text(F.col(c)).alias(c) for c in columns])


def clean_investors(raw: DataFrame) -> DataFrame:
    """Cleaned investor sheet: tidy text, ticket sizes as numbers (commas make
    a value unparseable), sector lists mapped to canonical sectors, identical
    rows kept once."""
    tidy = tidy_sheet(raw, INVESTOR_COLUMNS)
    return tidy.select(
        *[
            parse_number(F.col(c)).alias(c)
            if c in ("TicketSizeMin", "TicketSizeMax")
            else recode(F.col(c), SECTOR_FOCUS).alias(c)
            if c == "SectorFocus"
            else F.col(c)
            for c in INVESTOR_COLUMNS
        ]
    ).distinct()


def clean_developers(raw: DataFrame) -> DataFrame:
    """Cleaned developer sheet: tidy text, project types mapped to canonical
    types (others kept), hectares and credits as numbers with thousands commas
    removed, a ``Region`` from the country (unknown countries get NULL),
    identical rows kept once.  Status is left as cleaned: a missing status is
    already '' and needs no default."""
    tidy = tidy_sheet(raw, DEVELOPER_COLUMNS)
    out = []
    for c in DEVELOPER_COLUMNS:
        if c == "ProjectType":
            out.append(F.coalesce(recode(F.col(c), PROJECT_TYPES), F.col(c)).alias(c))
        elif c in ("Hectares", "EstimatedAnnualCredits"):
            out.append(parse_number(F.col(c), strip_commas=True).alias(c))
        else:
            out.append(F.col(c))
    return tidy.select(*out, recode(F.col("Country"), COUNTRY_REGIONS).alias("Region")).distinct()


# Request words that make a project-type filter mean afforestation/reforestation.
ARR_WORDS = ["arr", "afforestation", "reforestation"]


def filter_projects(projects: DataFrame, requests: DataFrame) -> DataFrame:
    """Projects answering each request ``(request_id, region, project_type,
    exact)``: the region must be equal; with ``exact`` the type must be equal;
    a type request naming ARR, afforestation or reforestation matches
    'Afforestation/Reforestation' or any type containing 'arr' in any case;
    any other type request is a case-insensitive regex on the type.  An
    equi-join on region, then the type test."""
    joined = requests.join(projects.withColumnRenamed("Region", "region"), on="region")
    want = F.lower(F.col("project_type"))
    arr = F.exists(F.array(*[F.lit(w) for w in ARR_WORDS]), lambda w: want.contains(w))
    fuzzy = F.when(
        arr,
        F.col("ProjectType").contains("Afforestation/Reforestation") | F.lower("ProjectType").contains("arr"),
    ).otherwise(F.regexp(F.col("ProjectType"), F.concat(F.lit("(?i)"), F.col("project_type"))))
    ok = F.when(F.col("exact"), F.col("ProjectType") == F.col("project_type")).otherwise(
        F.col("project_type").isNull() | fuzzy)
    return joined.where(F.coalesce(ok, F.lit(False))).drop("region", "project_type", "exact")


def _substrings(col: str, max_len: int | None = None) -> Column:
    """Every non-empty substring of a string column, as an array."""
    n = F.length(F.col(col))
    starts = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))
    return F.flatten(
        F.transform(
            starts,
            lambda s: F.transform(
                F.sequence(F.lit(1), F.greatest(n - s + 1, F.lit(1))),
                lambda ln: F.substring(F.col(col), s, ln),
            ),
        )
    )


def resolve_mentions(mentions: DataFrame, investors: DataFrame) -> DataFrame:
    """Resolve lower-case ``mention`` words to investor ids, first rule that hits:
    'id' (the mention is i + digits; accepted even if unknown), 'alias' (some
    fund name's first word occurs inside the mention), 'name' (the mention
    occurs inside some fund name); the smallest id wins; else 'unresolved'.

    Containment is turned into equi-joins on substrings: a word has few
    substrings, a fund name a few hundred, so no mention is compared with
    every investor.
    """
    funds = investors.where(F.coalesce(F.col("FundName") != "", F.lit(False))).select(
        "InvestorID", F.lower("FundName").alias("_name")
    )
    first_words = funds.select(
        "InvestorID", F.element_at(F.split(F.col("_name"), " "), 1).alias("_piece")
    ).where(F.col("_piece") != "")
    name_pieces = funds.select("InvestorID", F.explode(F.array_distinct(_substrings("_name"))).alias("_piece"))
    m = mentions.select(F.lower("mention").alias("mention")).distinct()
    m_pieces = m.select("mention", F.explode(F.array_distinct(_substrings("mention"))).alias("_piece"))
    alias = m_pieces.join(first_words, on="_piece").groupBy("mention").agg(F.min("InvestorID").alias("_alias"))
    named = m.join(name_pieces.withColumnRenamed("_piece", "mention"), on="mention").groupBy("mention").agg(
        F.min("InvestorID").alias("_named")
    )
    is_id = F.col("mention").rlike(r"^i[0-9]+$")
    out = m.join(alias, on="mention", how="left").join(named, on="mention", how="left")
    return out.select(
        "mention",
        F.when(is_id, F.upper("mention")).otherwise(F.coalesce(F.col("_alias"), F.col("_named"))).alias("InvestorID"),
        F.when(is_id, "id")
        .when(F.col("_alias").isNotNull(), "alias")
        .when(F.col("_named").isNotNull(), "name")
        .otherwise("unresolved")
        .alias("rule"),
    )
