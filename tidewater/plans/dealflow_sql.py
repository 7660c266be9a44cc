"""Reference SQL (DuckDB dialect) stating what the deal-flow, question and
vector jobs return, over the raw tables registered as views."""

_WS = r"[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]"


def _clean(col: str) -> str:
    collapsed = f"regexp_replace(coalesce({col}, ''), '{_WS}+', ' ', 'g')"
    return f"regexp_replace({collapsed}, '^ | $', '', 'g')"


_COLS = ["InvestorID", "FundName", "RegionFocus", "TicketSizeCurrency", "TicketSizeMin", "TicketSizeMax",
         "SectorFocus", "PreferredStructures", "Restrictions", "PrimaryContactName", "PrimaryContactEmail",
         "InvestmentMandateText", "PriorInteractions", "Notes"]

_SECTORS = """(VALUES
  ('NbS, ARR, REDD+', 'ARR/REDD+'), ('ARR, REDD+, NbS', 'ARR/REDD+'), ('ARR, AWD', 'ARR/Agriculture'),
  ('Agriculture, Restoration, Agroforestry', 'Agriculture/Agroforestry'),
  ('ARR, Mangroves, Community projects', 'ARR/Blue Carbon'),
  ('Large-scale NbS, Timber, Infrastructure', 'Large-scale NbS'), ('Early-stage ARR, Agroforestry', 'Early-stage ARR'),
  ('Methane mitigation, ARR, Tech pilots', 'Methane/Tech'), ('NbS, Biochar, Blended structures', 'Biochar/Blended Finance'),
  ('Rural development, AGRI, Smallholder', 'Agriculture/Smallholder'), ('Mangroves, Coastal NbS', 'Blue Carbon'),
  ('Timber, Large ARR, Carbon Removal', 'Timber/ARR')) AS s(k, v)"""


def _num(col: str) -> str:
    return f"CASE WHEN isnan(TRY_CAST({col} AS DOUBLE)) THEN NULL ELSE TRY_CAST({col} AS DOUBLE) END"


CLEAN_INVESTOR_SHEET_SQL = f"""
WITH c AS (SELECT {", ".join(f"{_clean(c)} AS {c}" for c in _COLS)} FROM fund_investors),
k AS (SELECT * FROM c WHERE NOT ({" AND ".join(f"{c} = ''" for c in _COLS)}))
SELECT DISTINCT InvestorID, FundName, RegionFocus, TicketSizeCurrency, {_num('TicketSizeMin')} AS TicketSizeMin,
       {_num('TicketSizeMax')} AS TicketSizeMax, s.v AS SectorFocus, PreferredStructures, Restrictions,
       PrimaryContactName, PrimaryContactEmail, InvestmentMandateText, PriorInteractions, Notes
FROM k LEFT JOIN {_SECTORS} ON s.k = k.SectorFocus
"""

_W = r"[\p{L}\p{N}\p{M}_]"
_D = r"\p{Nd}"
_S = r"[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]"

CLASSIFY_QUESTIONS_SQL = f"""
WITH q AS (
  SELECT conv_id, turn, lower(regexp_replace(text, '^{_S}+|{_S}+$', '', 'g')) AS q
  FROM conversations WHERE role = 'user'
),
m AS (
  SELECT conv_id, turn, q,
    nullif(regexp_extract(q, 'project{_S}+(p{_D}+)', 1), '') AS proj,
    nullif(regexp_extract(q, 'investor{_S}+(i{_D}+)', 1), '') AS inv_id,
    nullif(regexp_extract(q, 'with{_S}+(i{_D}+)', 1), '') AS with_id,
    nullif(regexp_extract(q, 'investor{_S}+({_W}+)', 1), '') AS inv_word,
    nullif(regexp_extract(q, '(p{_D}+)', 1), '') AS any_proj
  FROM q
),
r AS (
  SELECT *,
    CASE
      WHEN contains(q, 'developers have arr projects in latin america') OR contains(q, 'arr projects latin america')
           OR contains(q, 'latin america arr developers') THEN 1
      WHEN proj IS NOT NULL AND (contains(q, 'investor') OR contains(q, 'match') OR contains(q, 'sector')
           OR contains(q, 'ticket')) THEN 2
      WHEN proj IS NOT NULL AND (contains(q, 'summarize') OR contains(q, 'communic')) THEN 3
      WHEN (inv_id IS NOT NULL OR with_id IS NOT NULL OR inv_word IS NOT NULL)
           AND (contains(q, 'action') OR contains(q, 'meeting')) THEN 4
      WHEN any_proj IS NOT NULL AND contains(q, 'investor') AND contains(q, 'match') THEN 5
      WHEN contains(q, 'methane') AND contains(q, 'asia') THEN 6
      ELSE 7 END AS intent
  FROM m
)
SELECT conv_id, turn, intent,
  CASE intent WHEN 2 THEN upper(proj) WHEN 3 THEN upper(proj)
    WHEN 4 THEN coalesce(upper(inv_id), upper(with_id), inv_word) WHEN 5 THEN upper(any_proj) END AS entity,
  CASE intent WHEN 1 THEN 'filter_projects' WHEN 2 THEN 'rank_investors_for_projects'
    WHEN 3 THEN 'project_communications' WHEN 4 THEN 'latest_meeting_brief'
    WHEN 5 THEN 'rank_investors_for_projects' WHEN 6 THEN 'filter_projects' ELSE 'vector_search' END AS target
FROM r
"""

_PAIRS = """
v AS (SELECT vec_id, label, embedding::DOUBLE[] AS e, sqrt(list_sum(list_transform(embedding::DOUBLE[], lambda x: x * x))) AS n
      FROM embeddings WHERE embedding IS NOT NULL),
p AS (
  SELECT q.vec_id AS query_id, q.label AS qlabel, c.vec_id, c.label,
         list_sum(list_transform(list_zip(q.e, c.e), lambda z: z[1] * z[2])) / (q.n * c.n) AS score
  FROM v q JOIN v c ON c.vec_id <> q.vec_id WHERE q.n > 0 AND c.n > 0
)
"""

VECTOR_SEARCH_SQL = f"""
WITH {_PAIRS}
SELECT query_id, rank, vec_id, label, score FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank FROM p
) WHERE rank <= 5
"""

VECTOR_SEARCH_LABEL_FILTER_SQL = f"""
WITH {_PAIRS},
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS r FROM p),
post AS (SELECT query_id, 'postfilter' AS mode,
                row_number() OVER (PARTITION BY query_id ORDER BY r)::INT AS rank, vec_id, score
         FROM ranked WHERE r <= 10 AND label = qlabel),
pre AS (SELECT query_id, 'prefilter' AS mode,
               row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
        FROM p WHERE label = qlabel)
SELECT * FROM post WHERE rank <= 5
UNION ALL
SELECT * FROM pre WHERE rank <= 5
"""

VECTOR_TABLE_ROUNDTRIP_SQL = "SELECT vec_id, embedding, label FROM embeddings"

_DEV_COLS = ["DeveloperID", "ProjectID", "DeveloperName", "AlternateNames", "Country", "ProjectType", "Status",
             "Hectares", "EstimatedAnnualCredits", "LandTenure", "FPICStatus", "PrimaryContactName",
             "PrimaryContactEmail", "LastContactSnippet", "DocumentsNotes"]

_TYPES = """(VALUES
  ('ARR', 'Afforestation/Reforestation'), ('AWD (rice)', 'Alternative Wetting&Drying'),
  ('Methane Leak Repair', 'Methane Reduction'), ('Biochar pilot', 'Biochar'), ('Mangrove Restoration', 'Blue Carbon'),
  ('Afforestation / ARR', 'Afforestation/Reforestation'), ('ARR + Timber', 'Afforestation/Reforestation'),
  ('ARR (smallholder)', 'Afforestation/Reforestation'), ('Afforestation / Agroforestry', 'Agroforestry'),
  ('Urban Afforestation', 'Urban Forestry')) AS t(k, v)"""

_REGIONS = """(VALUES
  ('Brazil', 'Latin America'), ('Peru', 'Latin America'), ('Colombia', 'Latin America'), ('Philippines', 'Asia'),
  ('Vietnam', 'Asia'), ('India', 'Asia'), ('Indonesia', 'Asia'), ('Nepal', 'Asia'), ('Kazakhstan', 'Asia'),
  ('Mongolia', 'Asia'), ('Senegal', 'Africa')) AS r(k, v)"""

_DEV_OUT = ", ".join(
    "coalesce(t.v, k.ProjectType) AS ProjectType" if c == "ProjectType"
    else f"{_num(f'replace(k.{c}, {chr(39)},{chr(39)}, {chr(39)}{chr(39)})')} AS {c}" if c in ("Hectares", "EstimatedAnnualCredits")
    else f"k.{c} AS {c}"
    for c in _DEV_COLS
)

CLEAN_DEVELOPER_SHEET_SQL = f"""
WITH c AS (SELECT {", ".join(f"{_clean(c)} AS {c}" for c in _DEV_COLS)} FROM dev_projects),
k AS (SELECT * FROM c WHERE NOT ({" AND ".join(f"{c} = ''" for c in _DEV_COLS)}))
SELECT DISTINCT {_DEV_OUT}, r.v AS Region
FROM k LEFT JOIN {_TYPES} ON t.k = k.ProjectType LEFT JOIN {_REGIONS} ON r.k = k.Country
"""

MATCH_PAIRS_SQL = f"""
WITH d AS ({CLEAN_DEVELOPER_SHEET_SQL}),
i AS ({CLEAN_INVESTOR_SHEET_SQL}),
s AS (
  SELECT d.ProjectID, d.DeveloperName AS ProjectName, i.InvestorID, i.FundName AS InvestorName, d.Region,
         d.ProjectType,
         (i.RegionFocus = 'Global' OR (d.Region IS NOT NULL AND contains(i.RegionFocus, d.Region))) AS reg,
         coalesce(i.SectorFocus IS NOT NULL AND
                  len(list_filter(string_split(d.ProjectType, ' '), lambda x: x <> '' AND contains(i.SectorFocus, x))) > 0,
                  false) AS sec,
         coalesce(i.TicketSizeMin <= d.Hectares * 1000 AND
                  d.Hectares * 1000 <= CASE WHEN i.TicketSizeMax = 0 THEN 'inf'::DOUBLE ELSE i.TicketSizeMax END,
                  false) AS tic
  FROM d CROSS JOIN i
),
v AS (
  SELECT *, (CASE WHEN coalesce(reg, false) THEN 30 ELSE 0 END) + (CASE WHEN sec THEN 40 ELSE 0 END)
            + (CASE WHEN tic THEN 30 ELSE 0 END) AS score
  FROM s
)
SELECT ProjectID, ProjectName, InvestorID, InvestorName, score / 100.0::DOUBLE AS MatchScore,
       concat_ws('; ', CASE WHEN coalesce(reg, false) THEN 'Region alignment: ' || coalesce(Region, '') END,
                 CASE WHEN sec THEN 'Sector alignment: ' || ProjectType END) AS MatchReasons
FROM v WHERE score > 30
"""

_MAIL_TEXT = ["From", "To", "Cc", "Subject", "Body"]

EMAIL_PROJECT_REFERENCES_SQL = f"""
WITH m AS (
  SELECT *, row_number() OVER (PARTITION BY EmailID ORDER BY Date NULLS FIRST, "From" NULLS FIRST,
         "To" NULLS FIRST, Cc NULLS FIRST, Subject NULLS FIRST, Body NULLS FIRST) AS rn
  FROM mail_messages WHERE EmailID IS NOT NULL
),
e AS (SELECT EmailID, {_clean('Body')} AS Body FROM m WHERE rn = 1),
p AS (SELECT DISTINCT ProjectID FROM ({CLEAN_DEVELOPER_SHEET_SQL}) WHERE length(ProjectID) > 0)
SELECT DISTINCT e.EmailID, p.ProjectID FROM e CROSS JOIN p WHERE contains(e.Body, p.ProjectID)
"""

SHEET_VALUE_COUNTS_SQL = f"""
WITH d AS ({CLEAN_DEVELOPER_SHEET_SQL}),
i AS ({CLEAN_INVESTOR_SHEET_SQL}),
m AS ({MATCH_PAIRS_SQL}),
v AS (
  SELECT 'Region' AS dimension, Region AS value FROM d
  UNION ALL SELECT 'ProjectType', ProjectType FROM d
  UNION ALL SELECT 'SectorFocus', SectorFocus FROM i
  UNION ALL SELECT 'MatchesPerProject', ProjectID FROM m
)
SELECT dimension, value, count(*) AS count FROM v WHERE value IS NOT NULL GROUP BY dimension, value
"""

PORTFOLIO_KPIS_SQL = f"""
WITH d AS ({CLEAN_DEVELOPER_SHEET_SQL}),
i AS ({CLEAN_INVESTOR_SHEET_SQL})
SELECT (SELECT count(*) FROM d) AS n_projects,
       (SELECT count(*) FROM i) AS n_investors,
       (SELECT count(DISTINCT EmailID) FROM mail_messages) AS n_emails,
       (SELECT count(DISTINCT TranscriptID) FROM meeting_transcripts) AS n_meetings,
       (SELECT sum(Hectares) FROM d) AS total_hectares,
       (SELECT sum(EstimatedAnnualCredits) FROM d) AS total_credits,
       (SELECT avg(TicketSizeMin) FROM i) AS mean_min_ticket,
       (SELECT count(*) FILTER (WHERE RegionFocus = 'Global') FROM i) AS global_investors
"""

_FAMILIES = """(VALUES
  (0, 'Afforestation/Reforestation', 'arr'), (0, 'Afforestation/Reforestation', 'afforestation'),
  (0, 'Afforestation/Reforestation', 'reforestation'), (0, 'Afforestation/Reforestation', 'forest'),
  (1, 'Methane Reduction', 'methane'), (1, 'Methane Reduction', 'emission'), (1, 'Methane Reduction', 'leak'),
  (2, 'Blue Carbon', 'mangrove'), (2, 'Blue Carbon', 'blue carbon'), (2, 'Blue Carbon', 'coastal'),
  (3, 'Biochar', 'biochar'), (4, 'Agriculture', 'agriculture'), (4, 'Agriculture', 'agroforestry'),
  (4, 'Agriculture', 'awd')) AS f(idx, name, kw)"""


def _pytext(v: str) -> str:
    return (f"CASE WHEN {v} = 'inf'::DOUBLE THEN 'inf' WHEN {v} = floor({v}) "
            f"THEN CAST(CAST(floor({v}) AS BIGINT) AS VARCHAR) || '.0' ELSE CAST({v} AS VARCHAR) END")


_ORDER_ROW = ", ".join(f"{c} NULLS FIRST" for c in _DEV_COLS if c != "ProjectID") + ", Region NULLS FIRST"

RANK_INVESTORS_SQL = f"""
WITH d AS ({CLEAN_DEVELOPER_SHEET_SQL}),
p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ProjectID ORDER BY {_ORDER_ROW}) AS rn
                 FROM d WHERE length(ProjectID) > 0) WHERE rn = 1
),
i AS ({CLEAN_INVESTOR_SHEET_SQL}),
pf AS (SELECT DISTINCT p.ProjectID, f.idx FROM p JOIN {_FAMILIES} ON contains(lower(p.ProjectType), f.kw)),
inf AS (SELECT DISTINCT i.InvestorID, f.idx FROM i JOIN {_FAMILIES} ON contains(lower(i.SectorFocus), f.kw)),
fam AS (SELECT pf.ProjectID, inf.InvestorID, min(pf.idx) AS idx FROM pf JOIN inf USING (idx)
        GROUP BY pf.ProjectID, inf.InvestorID),
names AS (SELECT DISTINCT idx, name FROM {_FAMILIES}),
s AS (
  SELECT p.ProjectID, i.InvestorID, i.FundName, p.Region, fam.idx AS fidx, names.name AS fname,
         CASE WHEN p.Hectares IS NULL THEN NULL WHEN p.EstimatedAnnualCredits IS NULL THEN p.Hectares * 1000
              ELSE greatest(p.Hectares * 1000, p.EstimatedAnnualCredits * 10) END AS scale,
         i.TicketSizeMin AS lo,
         CASE WHEN i.TicketSizeMax = 0 THEN 'inf'::DOUBLE ELSE i.TicketSizeMax END AS hi,
         coalesce(i.RegionFocus = 'Global' OR (p.Region IS NOT NULL AND contains(i.RegionFocus, p.Region)), false) AS reg
  FROM p CROSS JOIN i
  LEFT JOIN fam ON fam.ProjectID = p.ProjectID AND fam.InvestorID = i.InvestorID
  LEFT JOIN names ON names.idx = fam.idx
),
t AS (
  SELECT *, coalesce(lo <= scale AND scale <= hi, false) AS inr FROM s
),
u AS (
  SELECT *, NOT inr AND coalesce(scale > 0 AND abs(scale - lo) / scale < 2, false) AS near,
         (CASE WHEN fidx IS NOT NULL THEN 50 ELSE 0 END)
         + (CASE WHEN inr THEN 30 WHEN NOT inr AND coalesce(scale > 0 AND abs(scale - lo) / scale < 2, false)
                 THEN 15 ELSE 0 END)
         + (CASE WHEN reg THEN 20 ELSE 0 END) AS score
  FROM t
),
v AS (
SELECT ProjectID, InvestorID, FundName, score,
       list_filter([
         CASE WHEN fidx IS NOT NULL THEN 'Sector match: ' || fname END,
         CASE WHEN inr THEN 'Ticket size appropriate: $' || (CASE WHEN lo = 0 THEN '0' ELSE {_pytext('lo')} END)
                            || 'M-$' || {_pytext('hi')} || 'M'
              WHEN near THEN 'Ticket size approximately matches' END,
         CASE WHEN reg THEN 'Region match: ' || coalesce(Region, '') END
       ], lambda x: x IS NOT NULL) AS reasons
FROM u WHERE score > 30
)
SELECT ProjectID,
       CAST(row_number() OVER (PARTITION BY ProjectID ORDER BY score DESC, InvestorID, FundName, reasons)
            AS INTEGER) AS rank,
       InvestorID, FundName, score / 100.0::DOUBLE AS score, reasons
FROM v
"""

_ACTION_WORDS = "['schedule', 'visit', 'share', 'prepare', 'review', 'assist', 'help', 'update', 'confirm']"

MEETING_ENTITIES_SQL = f"""
WITH d AS ({CLEAN_DEVELOPER_SHEET_SQL}),
i AS ({CLEAN_INVESTOR_SHEET_SQL}),
m AS (SELECT TranscriptID, {_clean('min(TranscriptText)')} AS TranscriptText
      FROM meeting_transcripts WHERE TranscriptID IS NOT NULL GROUP BY TranscriptID),
da AS (
  SELECT DISTINCT trim(a) AS alias, ProjectID
  FROM (SELECT ProjectID, unnest(list_concat([DeveloperName], string_split(AlternateNames, ';'))) AS a FROM d)
  WHERE length(trim(a)) > 0
),
fa AS (
  SELECT DISTINCT a AS alias, InvestorID
  FROM (SELECT InvestorID, unnest([FundName, string_split(FundName, ' ')[1]]) AS a FROM i WHERE length(FundName) > 0)
  WHERE length(a) > 0
),
mp AS (SELECT m.TranscriptID, list_sort(list(DISTINCT da.ProjectID)) AS projects
       FROM m JOIN da ON contains(m.TranscriptText, da.alias) GROUP BY m.TranscriptID),
mi AS (SELECT m.TranscriptID, list_sort(list(DISTINCT fa.InvestorID)) AS investors
       FROM m JOIN fa ON contains(m.TranscriptText, fa.alias) GROUP BY m.TranscriptID)
SELECT m.TranscriptID, coalesce(mp.projects, []::VARCHAR[]) AS projects,
       coalesce(mi.investors, []::VARCHAR[]) AS investors,
       list_filter({_ACTION_WORDS}, lambda w: contains(lower(m.TranscriptText), w)) AS actions
FROM m LEFT JOIN mp USING (TranscriptID) LEFT JOIN mi USING (TranscriptID)
"""
