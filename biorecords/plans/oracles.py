"""DuckDB SQL stating what some jobs return, over the tables registered as views under their names.

Each constant is the job's result written directly in SQL, used by the tests
to compare against the Spark plan.
"""

from __future__ import annotations

# Rows with a usable id: not NULL and not only white space.
_VALID = "regexp_matches(id, '[^\\s\\x{00a0}\\x{2000}-\\x{200a}\\x{3000}\\x{1c}-\\x{1f}\\x{85}\\x{1680}\\x{2028}\\x{2029}\\x{202f}\\x{205f}]')"

DEDUP_DROP_ALL = f"""
SELECT * FROM occurrence_raw
WHERE id IN (SELECT id FROM occurrence_raw WHERE {_VALID} GROUP BY id HAVING count(*) = 1)
"""

# Ids whose copies agree on every column but the landing time keep one row, landed earliest.
DEDUP_DROP_CONFLICTS = f"""
WITH v AS (SELECT * FROM occurrence_raw WHERE {_VALID}),
agree AS (
  SELECT id FROM v GROUP BY id
  HAVING count(DISTINCT struct_pack(dataset_key, basisOfRecord, sex, lifeStage, establishmentMeans, typeStatus,
    individualCount, eventDate, "year", "month", "day", dateIdentified, modified, decimalLatitude, decimalLongitude,
    countryCode, country, minimumElevationInMeters, maximumElevationInMeters, minimumDepthInMeters,
    maximumDepthInMeters, coordinateUncertaintyInMeters, scientificName, associatedMedia, occurrenceRemarks)) = 1
)
SELECT * EXCLUDE (ingested_at), min(ingested_at) AS ingested_at
FROM v WHERE id IN (SELECT id FROM agree) GROUP BY ALL
"""

# Surrounding white space, as the interpreters trim it.
_WS = "[\\s\\x{00a0}\\x{2000}-\\x{200a}\\x{3000}\\x{1c}-\\x{1f}\\x{85}\\x{1680}\\x{2028}\\x{2029}\\x{202f}\\x{205f}]"
_TRIM = f"^{_WS}+|{_WS}+$"

# Records per interpreted basis of record, with how many carry BASIS_OF_RECORD_INVALID.
BASIS_OF_RECORD_SUMMARY = f"""
WITH recs AS ({DEDUP_DROP_CONFLICTS}),
voc AS (
  SELECT regexp_replace(lower(nullif(regexp_replace(alias, '{_TRIM}', '', 'g'), '')), '[^a-z0-9]', '', 'g') AS k,
         min(canonical) AS canonical
  FROM term_vocabulary WHERE field = 'basisOfRecord' GROUP BY 1
),
x AS (SELECT nullif(regexp_replace(basisOfRecord, '{_TRIM}', '', 'g'), '') AS c FROM recs),
y AS (
  SELECT x.c, voc.canonical FROM x
  LEFT JOIN voc ON voc.k <> '' AND voc.k = regexp_replace(lower(x.c), '[^a-z0-9]', '', 'g')
)
SELECT canonical AS basisOfRecord, count(*) AS records,
       sum(CASE WHEN c IS NOT NULL AND canonical IS NULL THEN 1 ELSE 0 END) AS invalid
FROM y GROUP BY 1
"""

ORPHAN_EXTENSION_ROWS = """
SELECT 'measurement' AS extension, coreid, count(*) AS rows FROM measurement_raw
WHERE coreid NOT IN (SELECT id FROM occurrence_raw WHERE id IS NOT NULL) GROUP BY coreid
UNION ALL
SELECT 'multimedia', coreid, count(*) FROM multimedia_raw
WHERE coreid NOT IN (SELECT id FROM occurrence_raw WHERE id IS NOT NULL) GROUP BY coreid
"""

APPROX_DISTINCT_IDS_ROWS = """
SELECT dataset_key, count(*) AS rows FROM occurrence_raw GROUP BY dataset_key
"""

ORACLES = {
    "dedup_drop_all": DEDUP_DROP_ALL,
    "dedup_drop_conflicts": DEDUP_DROP_CONFLICTS,
    "basis_of_record_summary": BASIS_OF_RECORD_SUMMARY,
    "orphan_extension_rows": ORPHAN_EXTENSION_ROWS,
}
