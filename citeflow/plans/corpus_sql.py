"""Reference SQL (DuckDB dialect) for the corpus reports.

Each constant states, over the raw tables registered as views under their
names, what the Spark plan of the same name returns.  Tests compare the two.
They follow the definitions literally (rank every publication, count
the prefix) rather than the Spark plans' histogram shortcuts.
"""

# Complete records, citation counts and author publication rows.
KEPT_CTE = """
kept AS (
  SELECT * FROM publications
  WHERE recid IS NOT NULL AND title IS NOT NULL AND authors IS NOT NULL AND co_authors IS NOT NULL
    AND "references" IS NOT NULL AND citations IS NOT NULL AND creation_date IS NOT NULL
    AND abstract IS NOT NULL AND free_keywords IS NOT NULL AND standardized_keywords IS NOT NULL
),
counts AS (
  SELECT cited_id, count(*) AS num_cited
  FROM (SELECT unnest("references") AS cited_id FROM kept)
  WHERE cited_id IS NOT NULL GROUP BY cited_id
),
credits AS (
  SELECT recid AS cited_id, unnest(list_concat(authors, co_authors)) AS author,
         TRY_CAST(regexp_extract(creation_date, '[0-9]{4}') AS INTEGER) AS pub_year
  FROM kept
),
ap AS (
  SELECT cr.author, cr.cited_id, c.num_cited, max(cr.pub_year) AS pub_year
  FROM credits cr JOIN counts c USING (cited_id)
  WHERE cr.author IS NOT NULL AND cr.author <> ''
  GROUP BY cr.author, cr.cited_id, c.num_cited
),
ranked_pubs AS (
  SELECT author, num_cited, row_number() OVER (PARTITION BY author ORDER BY num_cited DESC) AS r FROM ap
),
hidx AS (
  SELECT author, CAST(max(CASE WHEN num_cited >= r THEN r ELSE 0 END) AS BIGINT) AS h_index
  FROM ranked_pubs GROUP BY author
),
pairs AS (
  SELECT authors[1] AS author, unnest(co_authors) AS collaborator FROM kept WHERE len(authors) > 0
),
collabs AS (
  SELECT author, collaborator, count(*) AS num_collab FROM pairs
  WHERE author IS NOT NULL AND collaborator IS NOT NULL AND author <> ''
  GROUP BY author, collaborator
)
"""

CITATION_COUNTS_SQL = f"WITH {KEPT_CTE} SELECT cited_id, num_cited FROM counts"

CITED_PUBLICATIONS_SQL = f"""WITH {KEPT_CTE}
SELECT c.cited_id, c.num_cited, list_concat(k.authors, k.co_authors) AS all_authors,
       TRY_CAST(regexp_extract(k.creation_date, '[0-9]{{4}}') AS INTEGER) AS pub_year
FROM counts c JOIN kept k ON k.recid = c.cited_id"""

AUTHOR_PUBLICATIONS_SQL = f"WITH {KEPT_CTE} SELECT author, cited_id, num_cited, pub_year FROM ap"

H_INDEX_SQL = f"WITH {KEPT_CTE} SELECT author, h_index FROM hidx"

PUBLICATION_MAP_TEXT_SQL = f"""WITH {KEPT_CTE}
SELECT author, '{{' || string_agg('"' || cited_id || '":' || num_cited, ',' ORDER BY cited_id) || '}}' AS pub
FROM ap GROUP BY author"""

CITATION_CURVE_SQL = f"""WITH {KEPT_CTE}
SELECT author, row_number() OVER (PARTITION BY author ORDER BY num_cited DESC, cited_id) AS rank,
       cited_id, num_cited FROM ap"""

COLLABORATION_PAIRS_SQL = f"""WITH {KEPT_CTE}
SELECT author, collaborator FROM pairs WHERE author IS NOT NULL AND collaborator IS NOT NULL"""

COLLABORATION_COUNTS_SQL = f"WITH {KEPT_CTE} SELECT author, collaborator, num_collab FROM collabs"

COLLABORATOR_DEGREES_SQL = f"""WITH {KEPT_CTE},
o AS (SELECT author AS name, count(*) AS n_out, sum(num_collab) AS n_pairs_out FROM collabs GROUP BY author),
i AS (SELECT collaborator AS name, count(*) AS n_in FROM collabs GROUP BY collaborator)
SELECT coalesce(o.name, i.name) AS name, coalesce(n_out, 0) AS n_out, coalesce(n_in, 0) AS n_in,
       CAST(coalesce(n_pairs_out, 0) AS BIGINT) AS n_pairs_out
FROM o FULL OUTER JOIN i ON o.name = i.name"""

DROP_INCOMPLETE_RECORDS_SQL = f"WITH {KEPT_CTE} SELECT * FROM kept"

PROJECT_PUBLICATIONS_SQL = f"""WITH {KEPT_CTE}
SELECT recid, authors, co_authors, "references", creation_date FROM kept"""

CITATION_EDGES_SQL = f"""WITH {KEPT_CTE}
SELECT recid, cited_id FROM (SELECT recid, unnest("references") AS cited_id FROM kept)
WHERE cited_id IS NOT NULL"""

LEAD_AUTHORS_SQL = f"""WITH {KEPT_CTE}
SELECT recid, authors[1] AS author, co_authors, creation_date FROM kept"""

PUBLICATION_YEAR_SQL = f"""WITH {KEPT_CTE}
SELECT recid, creation_date, TRY_CAST(regexp_extract(creation_date, '[0-9]{{4}}') AS INTEGER) AS pub_year
FROM kept"""

MERGE_AUTHORS_SQL = f"WITH {KEPT_CTE} SELECT recid, list_concat(authors, co_authors) AS all_authors FROM kept"

CREDITED_AUTHORS_SQL = f"""WITH {KEPT_CTE}
SELECT recid, author FROM (SELECT recid, unnest(list_concat(authors, co_authors)) AS author FROM kept)
WHERE author IS NOT NULL AND author <> ''"""

QUARANTINE_INCOMPLETE_RECORDS_SQL = """
SELECT recid, list_filter([
  CASE WHEN recid IS NULL THEN 'recid' END, CASE WHEN title IS NULL THEN 'title' END,
  CASE WHEN authors IS NULL THEN 'authors' END, CASE WHEN co_authors IS NULL THEN 'co_authors' END,
  CASE WHEN "references" IS NULL THEN 'references' END, CASE WHEN citations IS NULL THEN 'citations' END,
  CASE WHEN creation_date IS NULL THEN 'creation_date' END, CASE WHEN abstract IS NULL THEN 'abstract' END,
  CASE WHEN free_keywords IS NULL THEN 'free_keywords' END,
  CASE WHEN standardized_keywords IS NULL THEN 'standardized_keywords' END], lambda x: x IS NOT NULL) AS null_fields
FROM publications
WHERE recid IS NULL OR title IS NULL OR authors IS NULL OR co_authors IS NULL OR "references" IS NULL
   OR citations IS NULL OR creation_date IS NULL OR abstract IS NULL OR free_keywords IS NULL
   OR standardized_keywords IS NULL"""

DUPLICATE_RECIDS_SQL = """
SELECT recid, count(*) AS n_rows,
       count(DISTINCT (title, authors, co_authors, "references", citations, creation_date, abstract,
                       free_keywords, standardized_keywords)) AS n_versions
FROM publications GROUP BY recid HAVING count(*) >= 2"""

DANGLING_REFERENCES_SQL = f"""WITH {KEPT_CTE},
e AS (SELECT recid, unnest("references") AS cited_id FROM kept)
SELECT cited_id, count(*) AS num_cited, count(DISTINCT recid) AS n_citing,
       cited_id IN (SELECT recid FROM publications) AS has_incomplete_record
FROM e WHERE cited_id IS NOT NULL AND cited_id NOT IN (SELECT recid FROM kept)
GROUP BY cited_id"""

UNPARSED_YEARS_SQL = f"""WITH {KEPT_CTE}
SELECT creation_date, count(*) AS n_records, min(recid) AS min_recid FROM kept
WHERE NOT regexp_matches(creation_date, '[0-9]{{4}}') GROUP BY creation_date"""

TOP_AUTHORS_BY_H_INDEX_SQL = f"""WITH {KEPT_CTE},
board AS (SELECT h.author, h.h_index, (SELECT count(*) FROM ap WHERE ap.author = h.author) AS n_publications
          FROM hidx h)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY h_index DESC, n_publications DESC, author) AS rank,
         author, h_index, n_publications FROM board)
WHERE rank <= 100"""

H_INDEX_DISTRIBUTION_SQL = f"""WITH {KEPT_CTE}
SELECT h_index, count(*) AS n_authors FROM hidx GROUP BY h_index"""

MOST_CITED_PUBLICATIONS_SQL = f"""WITH {KEPT_CTE},
best AS (SELECT row_number() OVER (ORDER BY num_cited DESC, cited_id) AS rank, cited_id, num_cited FROM counts)
SELECT b.rank, b.cited_id, b.num_cited,
       EXISTS (SELECT 1 FROM kept k WHERE k.recid = b.cited_id) AS has_record,
       (SELECT min(title) FROM kept k WHERE k.recid = b.cited_id) AS title
FROM best b WHERE b.rank <= 100"""

AUTHOR_YEARLY_CITATIONS_SQL = f"""WITH {KEPT_CTE}
SELECT author, pub_year, count(*) AS n_publications, CAST(sum(num_cited) AS BIGINT) AS citations
FROM ap GROUP BY author, pub_year"""

AUTHOR_SUMMARIES_SQL = f"""WITH {KEPT_CTE}
SELECT ap.author, count(*) AS n_publications, CAST(sum(num_cited) AS BIGINT) AS total_citations,
       max(num_cited) AS max_cited, any_value(h.h_index) AS h_index,
       min(pub_year) AS first_year, max(pub_year) AS last_year
FROM ap JOIN hidx h USING (author) GROUP BY ap.author"""

H_INDEX_CHANGES_SQL = f"""WITH {KEPT_CTE}
SELECT coalesce(s.author, h.author) AS author, CAST(coalesce(s.h_index, 0) AS BIGINT) AS old_h,
       coalesce(h.h_index, 0) AS new_h
FROM h_index_store s FULL OUTER JOIN hidx h ON s.author = h.author
WHERE coalesce(s.h_index, 0) <> coalesce(h.h_index, 0)"""

# Per year Y, the h-index over rows dated up to Y, by brute force over every
# (author, year of a kept row) and every candidate h.
H_INDEX_TIMELINE_SQL = """
WITH kept AS (
  SELECT *, TRY_CAST(regexp_extract(creation_date, '[0-9]{4}') AS INTEGER) AS y FROM publications
  WHERE recid IS NOT NULL AND title IS NOT NULL AND authors IS NOT NULL AND co_authors IS NOT NULL
    AND "references" IS NOT NULL AND citations IS NOT NULL AND creation_date IS NOT NULL
    AND abstract IS NOT NULL AND free_keywords IS NOT NULL AND standardized_keywords IS NOT NULL
),
dated AS (SELECT * FROM kept WHERE y IS NOT NULL),
years AS (SELECT DISTINCT y AS year FROM dated),
cites AS (SELECT c, y FROM (SELECT unnest("references") AS c, y FROM dated) WHERE c IS NOT NULL),
credit AS (
  SELECT author, cited_id, min(y) AS first_y FROM (
    SELECT recid AS cited_id, y, unnest(list_concat(authors, co_authors)) AS author FROM dated)
  WHERE author IS NOT NULL AND author <> '' GROUP BY author, cited_id
),
at_year AS (
  SELECT cr.author, yr.year, cr.cited_id,
         (SELECT count(*) FROM cites ci WHERE ci.c = cr.cited_id AND ci.y <= yr.year) AS n
  FROM credit cr JOIN years yr ON cr.first_y <= yr.year
),
ranked AS (
  SELECT author, year, n, row_number() OVER (PARTITION BY author, year ORDER BY n DESC) AS r
  FROM at_year WHERE n >= 1
),
h AS (
  SELECT a.author, yr.year,
         coalesce((SELECT max(CASE WHEN n >= r THEN r ELSE 0 END) FROM ranked
                   WHERE ranked.author = a.author AND ranked.year = yr.year), 0) AS h
  FROM (SELECT DISTINCT author FROM credit) a CROSS JOIN years yr
),
steps AS (SELECT author, year, h, lag(h, 1, 0) OVER (PARTITION BY author ORDER BY year) AS prev FROM h)
SELECT author, year, CAST(h AS BIGINT) AS h_index FROM steps WHERE h <> prev"""

RELATED_PUBLICATIONS_SQL = f"""WITH {KEPT_CTE},
cites AS (
  SELECT DISTINCT record, cited_id
  FROM (SELECT record, unnest("references") AS cited_id FROM (SELECT row_number() OVER () AS record, "references" FROM kept))
  WHERE cited_id IS NOT NULL
),
citing AS (SELECT cited_id, count(*) AS n FROM cites GROUP BY cited_id),
together AS (
  SELECT x.cited_id, y.cited_id AS related_id, count(*) AS n_together
  FROM cites x JOIN cites y ON x.record = y.record AND x.cited_id <> y.cited_id
  GROUP BY x.cited_id, y.cited_id
),
alike AS (
  SELECT t.*, n_together / CAST(a.n + b.n - n_together AS DOUBLE) AS similarity
  FROM together t JOIN citing a ON a.cited_id = t.cited_id JOIN citing b ON b.cited_id = t.related_id
)
SELECT cited_id, rank, related_id, n_together, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY cited_id ORDER BY similarity DESC, n_together DESC, related_id) AS rank FROM alike)
WHERE rank <= 10"""
