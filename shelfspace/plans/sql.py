"""DuckDB statements of what some jobs return, over the input tables registered as views.

They restate a job's result in plain SQL, independently of the Spark plan,
and serve as its test oracle.
"""

from shelfspace.sources.tables import DEMOGRAPHIC_COLUMNS, SCHEMAS, STORE_MEASURE_COLUMNS

CURRENT_LOCATION = """
SELECT store_no, retail_outlet_location_sk, store_physical_location_no, active_status_cd,
       national_banner_desc, lower(trim(region_desc)) AS region_desc, postal_cd
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY store_no
    ORDER BY coalesce(active_status_cd = 'I', false), retail_outlet_location_sk DESC) AS rn
  FROM store_location)
WHERE rn = 1
"""

CURRENT_PRODUCT = """
SELECT item_no, item_sk, item_name, lvl2_name, lvl4_name, lvl5_name, category_id, brand_eng_nm
FROM (SELECT *, row_number() OVER (PARTITION BY item_no ORDER BY item_sk DESC) AS rn FROM product_dim)
WHERE rn = 1
"""

RETAIL_CALENDAR = """
SELECT DISTINCT calendar_dt, lower(trim(region_desc)) AS region_desc,
       CAST(fiscal_year_no AS VARCHAR) || lpad(CAST(ad_week_no AS VARCHAR), 2, '0') AS year_wk
FROM fiscal_calendar
"""

LOOKUP_COVERAGE = """
SELECT count(*) AS lines,
       count(*) FILTER (WHERE p.item_sk IS NULL) AS unmatched,
       count(*) FILTER (WHERE p.item_sk IS NULL) / count(*) AS miss_rate,
       count(*) FILTER (WHERE p.item_sk IS NULL) / count(*) <= 0.01 AS passed
FROM txn_item t LEFT JOIN (SELECT DISTINCT item_sk FROM product_dim) p ON t.item_sk = p.item_sk
"""

REPLICATION_CHECK = """
SELECT banner, count(*) AS rows, count(DISTINCT payload) AS payloads, count(DISTINCT region) AS members,
       count(DISTINCT payload) * count(DISTINCT region) = count(*) AS passed
FROM (SELECT upper(trim(banner)) AS banner, lower(trim(region_desc)) AS region,
             concat_ws('|', section_name_src, section_master, department, CAST(in_scope AS VARCHAR)) AS payload
      FROM section_lookup)
GROUP BY banner
"""

SECTION_FROM_NAME = """
WITH names AS (SELECT DISTINCT section_name FROM pog_primary),
parts AS (
  SELECT section_name,
         replace(regexp_replace(lower(regexp_replace(regexp_extract(section_name, '^([^0-9]*)[0-9]', 1),
                                                     '[^A-Za-z0-9]+', ' ', 'g')),
                                '\\b(the|and|more)\\b', '', 'g'), ' ', '') AS bare
  FROM names
  WHERE regexp_matches(section_name, '^[A-Za-z]') AND regexp_matches(section_name, '[0-9]'))
SELECT section_name, upper(substr(bare, 1, 1)) || substr(bare, 2) AS section_src
FROM parts WHERE bare <> ''
"""

CONSISTENT_WIDTHS = """
WITH rows AS (
  SELECT stockcode, width FROM pog_primary WHERE status = 'Released'
  UNION ALL SELECT stockcode, width FROM pog_secondary),
keyed AS (
  SELECT CASE WHEN regexp_matches(trim(stockcode), '^0+$') THEN '0'
              ELSE regexp_replace(trim(stockcode), '^0+', '') END AS item_no, width
  FROM rows)
SELECT item_no, CAST(round(CAST(max(width) AS DECIMAL(18, 6)), 2) AS DOUBLE) AS width FROM keyed GROUP BY item_no
"""

COMPETITOR_DENSITY = """
WITH c AS (
  SELECT bk, comp_banner_key, comp_banner_format AS f, comp_parent_co AS p,
         CAST(regexp_extract(drive_time, '([0-9]+)', 1) AS INTEGER) AS m
  FROM competitor_sites
  WHERE drive_time IS NOT NULL AND regexp_extract(drive_time, '([0-9]+)', 1) <> ''),
g AS (
  SELECT bk, comp_banner_key, m, 'all' AS grouping, 'all' AS group_value FROM c
  UNION ALL SELECT bk, comp_banner_key, m, 'format', f FROM c WHERE f IS NOT NULL
  UNION ALL SELECT bk, comp_banner_key, m, 'parent', p FROM c WHERE p IS NOT NULL
  UNION ALL SELECT bk, comp_banner_key, m, 'parent_format', p || '|' || f FROM c WHERE p IS NOT NULL AND f IS NOT NULL),
bands AS (SELECT unnest([5, 10, 15]) AS band_minutes),
grid AS (SELECT DISTINCT bk, grouping, group_value FROM g),
counted AS (
  SELECT bk, grouping, group_value, band_minutes, count(DISTINCT comp_banner_key) AS competitors
  FROM g JOIN bands ON g.m <= bands.band_minutes
  GROUP BY ALL)
SELECT grid.bk, grid.grouping, grid.group_value, bands.band_minutes,
       coalesce(counted.competitors, 0) AS competitors
FROM grid CROSS JOIN bands
LEFT JOIN counted USING (bk, grouping, group_value, band_minutes)
"""

BASKET_KPIS = """
WITH l AS (
  SELECT s.store_physical_location_no, t.transaction_rk, t.item_qty, t.selling_retail_amt,
         t.promo_sales_ind_cd IN ('B', 'R') AS promo
  FROM txn_item t JOIN store_location s USING (retail_outlet_location_sk)
  WHERE t.calendar_dt BETWEEN DATE '2025-03-02' AND DATE '2026-02-28'),
per AS (
  SELECT store_physical_location_no, count(DISTINCT transaction_rk) AS visits, sum(item_qty) AS units,
         CAST(sum(selling_retail_amt) AS DECIMAL(38, 2)) AS sales,
         CAST(coalesce(sum(selling_retail_amt) FILTER (WHERE promo), 0) AS DECIMAL(38, 2)) AS promo_sales,
         coalesce(sum(item_qty) FILTER (WHERE promo), 0) AS promo_units
  FROM l GROUP BY store_physical_location_no)
SELECT store_physical_location_no, visits, units, sales, promo_sales, promo_units,
       CAST(sales AS DOUBLE) / nullif(visits, 0) AS spend_per_visit,
       units / nullif(visits, 0) AS units_per_visit,
       CAST(sales AS DOUBLE) / nullif(units, 0) AS unit_price,
       CAST(promo_sales AS DOUBLE) / nullif(CAST(sales AS DOUBLE), 0) AS promo_sales_share,
       promo_units / nullif(units, 0) AS promo_units_share,
       CAST(sales AS DOUBLE) / nullif(CAST(sum(sales) OVER () AS DOUBLE), 0) AS sales_share
FROM per
"""

STORE_CLUSTER_MERGE = """
WITH r AS (
  SELECT DISTINCT lower(trim(region)) AS region, upper(trim(banner)) AS banner,
         trim(store_physical_location_no) AS store_physical_location_no, internal_cluster, external_cluster
  FROM reviewed_clusters),
known AS (SELECT DISTINCT trim(store_physical_location_no) AS store_physical_location_no FROM store_location),
lettered AS (
  SELECT *, CASE WHEN regexp_matches(external_cluster, '^[0-9]+$') THEN chr(64 + CAST(external_cluster AS INTEGER))
                 ELSE external_cluster END AS ext
  FROM r WHERE store_physical_location_no IN (SELECT store_physical_location_no FROM known))
SELECT region, banner, store_physical_location_no, internal_cluster, ext AS external_cluster,
       internal_cluster || ext AS merged_cluster
FROM lettered
"""

DUPLICATE_KEYS = """
WITH latest AS (
  SELECT *, max(drop_modified_date) OVER (PARTITION BY customer_card_sk) AS mx FROM card_history),
keyed AS (
  SELECT customer_card_sk, drop_modified_date, customer_card_id,
         count(*) OVER (PARTITION BY customer_card_sk, drop_modified_date) AS dup_count
  FROM latest WHERE drop_modified_date = mx)
SELECT * FROM keyed WHERE dup_count > 1
"""

ENRICH_TRANSACTIONS = """
SELECT t.transaction_rk, t.item_sk, p.item_no, p.lvl2_name, t.retail_outlet_location_sk, s.store_no,
       s.national_banner_desc, t.customer_sk, t.item_qty, t.selling_retail_amt, t.calendar_dt,
       year(t.calendar_dt) AS year, month(t.calendar_dt) AS month
FROM txn_item t
LEFT JOIN product_dim p USING (item_sk)
LEFT JOIN store_location s USING (retail_outlet_location_sk)
WHERE t.calendar_dt BETWEEN DATE '2025-03-02' AND DATE '2026-02-28'
"""

# The clean planogram restated as SQL views (common table expressions): version
# choice, facing imputation, section mapping, merged planograms, modal sections
# and widths. Jobs built on the clean planogram append their own steps.
_STRIP_ZEROS = "CASE WHEN regexp_matches(trim({c}), '^0+$') THEN '0' ELSE regexp_replace(trim({c}), '^0+', '') END"
_SECTION_FROM_NAME = (
    "CASE WHEN regexp_matches(section_name, '^[A-Za-z]') AND regexp_matches(section_name, '[0-9]') THEN "
    "nullif(upper(substr(replace(regexp_replace(lower(regexp_replace(regexp_extract(section_name, '^([^0-9]*)[0-9]', 1), "
    "'[^A-Za-z0-9]+', ' ', 'g')), '\\b(the|and|more)\\b', '', 'g'), ' ', ''), 1, 1)) || "
    "substr(replace(regexp_replace(lower(regexp_replace(regexp_extract(section_name, '^([^0-9]*)[0-9]', 1), "
    "'[^A-Za-z0-9]+', ' ', 'g')), '\\b(the|and|more)\\b', '', 'g'), ' ', ''), 2), '') END"
)

PLANOGRAM_VIEWS = f"""
loc AS (
  SELECT store_no, store_physical_location_no, lower(trim(region_desc)) AS region, national_banner_desc AS banner
  FROM (SELECT *, row_number() OVER (PARTITION BY store_no
          ORDER BY coalesce(active_status_cd = 'I', false), retail_outlet_location_sk DESC) AS rn
        FROM store_location) WHERE rn = 1),
rules AS (
  SELECT lower(trim(region_desc)) AS r_region, upper(trim(banner)) AS r_banner, section_name_src,
         min(section_master) AS section_master, min(department) AS department, bool_and(in_scope) AS in_scope
  FROM section_lookup GROUP BY ALL),
p_raw AS (
  SELECT store, section_name, {_SECTION_FROM_NAME} AS section_src, {_STRIP_ZEROS.format(c="stockcode")} AS item_no,
         release_date, facings, width, CAST(length_section_inches AS DOUBLE) AS len, casepack
  FROM pog_primary WHERE status = 'Released'),
s_raw AS (
  SELECT store, section_name, nullif(regexp_extract(section_name, '(?i)^SM *- *(.*?) +[0-9]', 1), '') AS section_src,
         {_STRIP_ZEROS.format(c="stockcode")} AS item_no,
         CAST(try_strptime(substr(release_date, 1, 2) || upper(substr(release_date, 3, 1)) || lower(substr(release_date, 4, 2))
                           || substr(release_date, 6, 4), '%d%b%Y') AS DATE) AS release_date,
         facings, width, CAST(length_section_inches AS DOUBLE) AS len, CAST(NULL AS INTEGER) AS casepack
  FROM pog_secondary),
p_pick AS (
  SELECT store, section_src, section_name FROM (
    SELECT *, row_number() OVER (PARTITION BY store, section_src ORDER BY rd DESC NULLS LAST, n DESC, section_name) AS rn
    FROM (SELECT store, section_src, section_name, max(release_date) AS rd, count(DISTINCT item_no) AS n
          FROM p_raw WHERE section_src IS NOT NULL GROUP BY ALL)) WHERE rn = 1),
p_lat AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT r.*, row_number() OVER (PARTITION BY r.store, r.item_no
             ORDER BY r.section_src, r.facings DESC NULLS LAST, r.width DESC NULLS LAST) AS rn
    FROM p_raw r SEMI JOIN p_pick USING (store, section_src, section_name)) WHERE rn = 1),
s_pick AS (
  SELECT store, section_src, section_name FROM (
    SELECT *, row_number() OVER (PARTITION BY store, section_src ORDER BY rd DESC NULLS LAST, n DESC, section_name) AS rn
    FROM (SELECT store, section_src, section_name, max(release_date) AS rd, count(DISTINCT item_no) AS n
          FROM s_raw WHERE section_src IS NOT NULL GROUP BY ALL)) WHERE rn = 1),
s_lat AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT r.*, row_number() OVER (PARTITION BY r.store, r.item_no
             ORDER BY r.section_src, r.facings DESC NULLS LAST, r.width DESC NULLS LAST) AS rn
    FROM s_raw r SEMI JOIN s_pick USING (store, section_src, section_name)) WHERE rn = 1),
s_comp AS (SELECT section_name, store, bool_and(facings IS NOT NULL) AS complete FROM s_lat GROUP BY ALL),
donors AS (
  SELECT l.section_name, l.store AS donor_store, l.item_no, l.facings AS fd
  FROM s_lat l JOIN s_comp c USING (section_name, store) WHERE c.complete),
overlap AS (
  SELECT r.section_name, r.store, d.donor_store, count(*) AS common, coalesce(sum(abs(r.facings - d.fd)), 0) AS diff
  FROM s_lat r JOIN s_comp c USING (section_name, store)
  JOIN donors d ON d.section_name = r.section_name AND d.item_no = r.item_no AND d.donor_store <> r.store
  WHERE NOT c.complete GROUP BY ALL),
best AS (
  SELECT section_name, store, donor_store FROM (
    SELECT *, row_number() OVER (PARTITION BY section_name, store ORDER BY common DESC, diff, donor_store) AS rn
    FROM overlap) WHERE rn = 1),
s_imp AS (
  SELECT l.* REPLACE (coalesce(l.facings, d.fd) AS facings)
  FROM s_lat l LEFT JOIN best b USING (section_name, store)
  LEFT JOIN donors d ON d.section_name = l.section_name AND d.donor_store = b.donor_store AND d.item_no = l.item_no),
mapped AS (
  SELECT x.store, x.section_name, x.item_no, x.facings, x.len, loc.region, loc.banner, x.feed,
         coalesce(r.section_master, x.section_src) AS section_master
  FROM (SELECT *, 'primary' AS feed FROM p_lat UNION ALL SELECT *, 'secondary' AS feed FROM s_imp) x
  JOIN loc ON x.store = loc.store_no
  LEFT JOIN rules r ON r.r_region = lower(trim(loc.region)) AND r.r_banner = upper(trim(loc.banner))
                   AND r.section_name_src = x.section_src
  WHERE coalesce(r.in_scope, true) AND x.facings IS NOT NULL),
sec AS (
  SELECT store, section_master, sum(len) AS section_length_in
  FROM (SELECT store, section_master, section_name, max(len) AS len FROM mapped GROUP BY ALL) GROUP BY ALL),
shared AS (SELECT store, section_master FROM mapped GROUP BY ALL HAVING count(item_no) > count(DISTINCT item_no)),
modal AS (
  SELECT region, banner, item_no, section_master FROM (
    SELECT *, row_number() OVER (PARTITION BY region, banner, item_no ORDER BY stores DESC, section_master) AS rn
    FROM (SELECT region, banner, item_no, section_master, count(DISTINCT store) AS stores
          FROM mapped GROUP BY region, banner, item_no, section_master)) WHERE rn = 1),
widths AS (
  SELECT item_no, CAST(round(CAST(max(width) AS DECIMAL(18, 6)), 2) AS DOUBLE) AS width FROM (
    SELECT {_STRIP_ZEROS.format(c="stockcode")} AS item_no, width FROM pog_primary WHERE status = 'Released'
    UNION ALL SELECT {_STRIP_ZEROS.format(c="stockcode")}, width FROM pog_secondary) GROUP BY item_no),
clean AS (
  SELECT m.store AS store_no, m.region, m.banner, m.section_master, m.item_no, CAST(m.facings AS INTEGER) AS facings,
         w.width, s.section_length_in, m.feed
  FROM mapped m SEMI JOIN modal USING (region, banner, item_no, section_master)
  JOIN sec s USING (store, section_master)
  LEFT JOIN widths w USING (item_no)
  WHERE NOT EXISTS (SELECT 1 FROM shared h WHERE h.store = m.store AND h.section_master = m.section_master)),
dept AS (
  SELECT c.*, r.department FROM clean c
  JOIN (SELECT lower(trim(region_desc)) AS r_region, upper(trim(banner)) AS r_banner, section_master,
               min(department) AS department
        FROM section_lookup WHERE in_scope GROUP BY ALL) r
    ON r.r_region = lower(trim(c.region)) AND r.r_banner = upper(trim(c.banner)) AND r.section_master = c.section_master),
lines AS (
  SELECT t.*, s.store_no, s.store_physical_location_no, p.item_no
  FROM txn_item t
  LEFT JOIN store_location s USING (retail_outlet_location_sk)
  LEFT JOIN product_dim p USING (item_sk)
  WHERE t.calendar_dt BETWEEN DATE '2025-03-02' AND DATE '2026-02-28')
"""

CLEAN_PLANOGRAMS = f"WITH {PLANOGRAM_VIEWS} SELECT * FROM clean"

ATTACH_DEPARTMENT = f"""WITH {PLANOGRAM_VIEWS}
SELECT store_no, item_no, region, banner, section_master, department FROM dept"""

LEGAL_BREAKS = f"""WITH {PLANOGRAM_VIEWS}
SELECT store_no, section_master, department, fixture_in, section_length_in, breaks, used_space,
       used_space / breaks AS space_per_break
FROM (
  SELECT *, greatest(1, CAST(round_even(section_length_in / fixture_in, 0) AS INTEGER)) AS breaks
  FROM (SELECT store_no, section_master, department,
               CASE WHEN department = 'Frozen' THEN 30 ELSE 48 END AS fixture_in,
               max(section_length_in) AS section_length_in, sum(facings * width) AS used_space
        FROM dept GROUP BY ALL))"""

SELLING_SHARE = f"""WITH {PLANOGRAM_VIEWS}
SELECT c.store_no, c.section_master, count(*) AS items, count(*) FILTER (WHERE s.sales > 0) AS selling_items,
       count(*) FILTER (WHERE s.sales > 0) / count(*) AS selling_share
FROM clean c
LEFT JOIN (SELECT store_no, item_no, sum(selling_retail_amt) AS sales FROM lines GROUP BY ALL) s USING (store_no, item_no)
GROUP BY ALL"""

BASKET_SECTIONS = f"""WITH {PLANOGRAM_VIEWS}
SELECT DISTINCT d.region, d.banner, d.department, l.transaction_rk, d.section_master
FROM lines l JOIN dept d USING (store_no, item_no)
WHERE l.item_sk IS NOT NULL"""

SECTION_ASSOCIATION_DISTANCES = f"""WITH {PLANOGRAM_VIEWS},
b AS (
  SELECT DISTINCT d.region, d.banner, d.department, l.transaction_rk, d.section_master
  FROM lines l JOIN dept d USING (store_no, item_no) WHERE l.item_sk IS NOT NULL),
tot AS (SELECT region, banner, department, count(DISTINCT transaction_rk) AS total_baskets FROM b GROUP BY ALL),
n AS (SELECT region, banner, department, section_master, count(*) AS n FROM b GROUP BY ALL),
pairs AS (
  SELECT x.region, x.banner, x.department, x.section_master AS section_a, y.section_master AS section_b,
         count(*) AS pair_baskets
  FROM b x JOIN b y USING (region, banner, department, transaction_rk)
  WHERE x.section_master <> y.section_master GROUP BY ALL)
SELECT p.region, p.banner, p.department, p.section_a, p.section_b, p.pair_baskets, na.n AS baskets_a,
       nb.n AS baskets_b, t.total_baskets,
       na.n * nb.n / (t.total_baskets * t.total_baskets) AS expected,
       (p.pair_baskets / t.total_baskets) / (na.n * nb.n / (t.total_baskets * t.total_baskets)) AS lift,
       1.0 / ((p.pair_baskets / t.total_baskets) / (na.n * nb.n / (t.total_baskets * t.total_baskets))) AS distance
FROM pairs p
JOIN n na ON na.region = p.region AND na.banner = p.banner AND na.department = p.department AND na.section_master = p.section_a
JOIN n nb ON nb.region = p.region AND nb.banner = p.banner AND nb.department = p.department AND nb.section_master = p.section_b
JOIN tot t ON t.region = p.region AND t.banner = p.banner AND t.department = p.department"""

SECTIONED_TRANSACTIONS = f"""WITH {PLANOGRAM_VIEWS}
SELECT c.region, c.banner, c.section_master, l.store_no, l.transaction_rk, l.customer_sk, l.customer_card_sk,
       l.item_no, l.calendar_dt
FROM lines l JOIN clean c USING (store_no, item_no)
WHERE l.item_sk IS NOT NULL AND l.customer_sk <> 1"""

WEIGHED_SECTIONS = f"""WITH {PLANOGRAM_VIEWS}
SELECT c.region, c.banner, c.section_master, count(*) AS lines,
       count(*) FILTER (WHERE item_weight IS NOT NULL AND item_weight <> 0) AS weighed_lines,
       count(*) FILTER (WHERE item_weight IS NOT NULL AND item_weight <> 0) / count(*) AS weight_share,
       count(*) FILTER (WHERE item_weight IS NOT NULL AND item_weight <> 0) / count(*) >= 0.95 AS weighed
FROM lines l JOIN clean c USING (store_no, item_no)
WHERE l.item_sk IS NOT NULL
GROUP BY c.region, c.banner, c.section_master"""

MODAL_SECTION = f"""WITH {PLANOGRAM_VIEWS}
SELECT region, banner, item_no, section_master, stores FROM (
  SELECT *, row_number() OVER (PARTITION BY region, banner, item_no ORDER BY stores DESC, section_master) AS rn
  FROM (SELECT region, banner, item_no, section_master, count(DISTINCT store) AS stores
        FROM mapped GROUP BY region, banner, item_no, section_master))
WHERE rn = 1"""

FACING_CAPS = f"""WITH {PLANOGRAM_VIEWS}
SELECT region, banner, section_master, p98_facings,
       greatest(1, CAST(round_even(p98_facings, 0) AS INTEGER)) AS cap
FROM (SELECT region, banner, section_master, quantile_cont(CAST(facings AS DOUBLE), 0.98) AS p98_facings
      FROM clean GROUP BY region, banner, section_master)"""

SECTION_BUDGETS = f"""WITH {PLANOGRAM_VIEWS},
b AS (
  SELECT *, greatest(1, CAST(round_even(section_length_in / fixture_in, 0) AS INTEGER)) AS breaks
  FROM (SELECT store_no, section_master, department,
               CASE WHEN department = 'Frozen' THEN 30 ELSE 48 END AS fixture_in,
               max(section_length_in) AS section_length_in, sum(facings * width) AS used_space
        FROM dept GROUP BY ALL))
SELECT store_no, department, section_master, breaks,
       CASE WHEN breaks <= 2 THEN 1 ELSE breaks - 2 END AS min_breaks, breaks + 2 AS max_breaks,
       used_space AS space_low, used_space AS space_high,
       sum(breaks) OVER (PARTITION BY store_no, department) AS dept_budget
FROM b"""

SALES_AND_MARGIN = """
WITH cal AS (
  SELECT DISTINCT calendar_dt, lower(trim(region_desc)) AS r,
         CAST(fiscal_year_no AS VARCHAR) || lpad(CAST(ad_week_no AS VARCHAR), 2, '0') AS year_wk
  FROM fiscal_calendar),
m AS (
  SELECT item_no, national_banner_desc, year_wk, avg(e2e_margin) AS um
  FROM unit_margin WHERE e2e_margin IS NOT NULL GROUP BY ALL),
l AS (
  SELECT t.*, s.store_physical_location_no, s.national_banner_desc, p.item_no
  FROM txn_item t
  LEFT JOIN store_location s USING (retail_outlet_location_sk)
  LEFT JOIN product_dim p USING (item_sk)
  WHERE t.calendar_dt BETWEEN DATE '2025-03-02' AND DATE '2026-02-28')
SELECT l.store_physical_location_no, l.item_no, CAST(sum(l.selling_retail_amt) AS DECIMAL(38, 2)) AS sales,
       sum(l.item_qty * m.um) AS margin, sum(l.item_qty) AS units,
       count(*) FILTER (WHERE m.um IS NULL) AS lines_without_margin
FROM l
LEFT JOIN cal ON cal.calendar_dt = l.calendar_dt AND cal.r = lower(trim(l.region))
LEFT JOIN m ON m.item_no = l.item_no AND m.national_banner_desc = l.national_banner_desc AND m.year_wk = cal.year_wk
GROUP BY l.store_physical_location_no, l.item_no"""

# Views on top of the clean planogram shared by the allocation and results statements.
RESULT_VIEWS = f"""{PLANOGRAM_VIEWS},
breaks AS (
  SELECT *, used_space / breaks AS space_per_break FROM (
    SELECT *, greatest(1, CAST(round_even(section_length_in / fixture_in, 0) AS INTEGER)) AS breaks
    FROM (SELECT store_no, section_master, department,
                 CASE WHEN department = 'Frozen' THEN 30 ELSE 48 END AS fixture_in,
                 max(section_length_in) AS section_length_in, sum(facings * width) AS used_space
          FROM dept GROUP BY ALL))),
names AS (
  SELECT store, section_master, list_sort(list(section_name)) AS planogram_names,
         CAST(count(*) AS INTEGER) AS n_planograms, sum(len) AS section_length_in
  FROM (SELECT store, section_master, section_name, max(len) AS len FROM mapped GROUP BY ALL) p
  WHERE NOT EXISTS (SELECT 1 FROM shared h WHERE h.store = p.store AND h.section_master = p.section_master)
  GROUP BY store, section_master),
shelves AS (
  SELECT store_no, section_master, shelves, theoretical_space,
         (used_space - theoretical_space) / theoretical_space AS deviation, space_per_break_new
  FROM (
    SELECT *, CAST(shelves * fixture_in * breaks AS DOUBLE) AS theoretical_space,
           CAST(shelves * fixture_in AS DOUBLE) AS space_per_break_new
    FROM (
      SELECT *, CAST(round_even(avg(n_raw) OVER (PARTITION BY section_master, names_key), 0) AS INTEGER) AS shelves
      FROM (
        SELECT b.*, array_to_string(coalesce(nm.planogram_names, []), chr(1)) AS names_key,
               (SELECT n FROM (SELECT unnest(range(3, 9)) AS n)
                ORDER BY abs(b.space_per_break / (b.fixture_in * n) - 1.0), n LIMIT 1) AS n_raw
        FROM breaks b LEFT JOIN names nm ON nm.store = b.store_no AND nm.section_master = b.section_master)))),
reviewed AS (
  SELECT trim(store_physical_location_no) AS store_physical_location_no, min(merge_cluster) AS merged_cluster
  FROM reviewed_clusters GROUP BY 1),
store_cluster AS (
  SELECT loc.store_no, r.store_physical_location_no, r.merged_cluster
  FROM loc JOIN reviewed r ON trim(loc.store_physical_location_no) = r.store_physical_location_no),
groups AS (
  SELECT *, region || '-' || banner || '-' || merged_cluster || '-' || department || '-' || section_master || '-'
            || CAST(size AS VARCHAR) || size_uom AS plan_group_id,
         sum(size) OVER (PARTITION BY store_no, department, size_uom) AS dept_size
  FROM (
    SELECT b.store_no, s.region, s.banner, b.section_master, b.department, sc.merged_cluster,
           CASE WHEN b.department = 'Frozen' THEN 'D' ELSE 'F' END AS size_uom,
           CAST(CASE WHEN b.department = 'Frozen' THEN b.breaks ELSE b.breaks * b.fixture_in / 12 END AS INTEGER) AS size
    FROM breaks b
    JOIN (SELECT DISTINCT store_no, region, banner FROM clean) s USING (store_no)
    JOIN store_cluster sc USING (store_no))),
consensus AS (
  SELECT plan_group_id, item_no, facings, stores, distinct_values, agree / stores AS agree_share FROM (
    SELECT k.plan_group_id, k.item_no, k.facings, st.stores, st.distinct_values,
           (SELECT count(*) FROM clean c2 JOIN groups g2 USING (store_no, section_master)
            WHERE g2.plan_group_id = k.plan_group_id AND c2.item_no = k.item_no AND c2.facings = k.facings) AS agree
    FROM (
      SELECT plan_group_id, item_no, CAST(round_even(median(facings), 0) AS INTEGER) AS facings
      FROM (SELECT plan_group_id, item_no, facings, count(*) AS cnt,
                   max(count(*)) OVER (PARTITION BY plan_group_id, item_no) AS top
            FROM clean JOIN groups USING (store_no, section_master) GROUP BY plan_group_id, item_no, facings)
      WHERE cnt = top GROUP BY plan_group_id, item_no) k
    JOIN (SELECT plan_group_id, item_no, count(*) AS stores, count(DISTINCT facings) AS distinct_values
          FROM clean JOIN groups USING (store_no, section_master) GROUP BY ALL) st USING (plan_group_id, item_no))),
product AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY item_no ORDER BY item_sk DESC) AS rn FROM product_dim)
  WHERE rn = 1)
"""

COMBINE_PLANOGRAMS = f"WITH {RESULT_VIEWS} SELECT store, section_master, planogram_names, n_planograms, section_length_in FROM names"

INFER_SHELVES = f"WITH {RESULT_VIEWS} SELECT * FROM shelves"

ADHERENT_PLANOGRAMS = f"""WITH {RESULT_VIEWS},
selling AS (
  SELECT c.store_no, c.section_master, count(*) FILTER (WHERE s.sales > 0) / count(*) AS selling_share
  FROM clean c
  LEFT JOIN (SELECT store_no, item_no, sum(selling_retail_amt) AS sales FROM lines GROUP BY ALL) s USING (store_no, item_no)
  GROUP BY ALL)
SELECT store_no, section_master, deviation, selling_share,
       coalesce(abs(deviation) <= 0.2 AND selling_share >= 0.8, false) AS adherent
FROM shelves JOIN selling USING (store_no, section_master)"""

LOCAL_ITEMS = f"""WITH {RESULT_VIEWS},
per AS (
  SELECT loc.region, loc.banner, l.store_no, l.item_no, sum(l.item_qty) AS units
  FROM lines l JOIN loc ON loc.store_no = l.store_no
  WHERE l.item_no IS NOT NULL GROUP BY ALL)
SELECT region, banner, store_no, item_no, units, share,
       coalesce(share > 0.2 AND units > 1, false) AS local
FROM (SELECT *, CAST(round(CAST(units / nullif(sum(units) OVER (PARTITION BY region, banner, item_no), 0)
                                AS DECIMAL(38, 18)), 3) AS DOUBLE) AS share FROM per)"""

LOCAL_SPACE = f"""WITH {RESULT_VIEWS},
per AS (
  SELECT loc.region, loc.banner, l.store_no, l.item_no, sum(l.item_qty) AS units
  FROM lines l JOIN loc ON loc.store_no = l.store_no WHERE l.item_no IS NOT NULL GROUP BY ALL),
local_items AS (
  SELECT store_no, item_no,
         coalesce(round(CAST(units / nullif(sum(units) OVER (PARTITION BY region, banner, item_no), 0) AS DECIMAL(38, 18)), 3) > 0.2
                  AND units > 1, false) AS local
  FROM per)
SELECT c.store_no, c.section_master, sum(c.facings * c.width) AS total_space,
       coalesce(sum(c.facings * c.width) FILTER (WHERE li.local), 0) AS local_space,
       coalesce(sum(c.facings * c.width) FILTER (WHERE li.local), 0) / nullif(sum(c.facings * c.width), 0) AS local_ratio
FROM clean c LEFT JOIN local_items li USING (store_no, item_no)
GROUP BY c.store_no, c.section_master"""

RESERVED_SPACE = f"""WITH {RESULT_VIEWS}
SELECT store_no, section_master, theoretical_space, 0.02 * theoretical_space AS reserve, 'override' AS source
FROM shelves"""

FROZEN_ITEMS = f"""WITH {PLANOGRAM_VIEWS}
SELECT item_no, bool_and(section_master = 'Eggs') AS frozen,
       CASE WHEN bool_and(section_master = 'Eggs') THEN 'section' END AS reason
FROM dept GROUP BY item_no"""

PLAN_GROUP_ID = f"""WITH {RESULT_VIEWS}
SELECT store_no, section_master, department, merged_cluster, size, size_uom, plan_group_id, dept_size FROM groups"""

CONSENSUS_FACINGS = f"WITH {RESULT_VIEWS} SELECT * FROM consensus"

ITEM_SEQUENCE = f"""WITH {RESULT_VIEWS}
SELECT region, banner, section_master, item_no, need_state,
       CAST(dense_rank() OVER (PARTITION BY region, banner, section_master ORDER BY need_state NULLS FIRST) AS INTEGER) AS need_state_idx,
       CAST(row_number() OVER (PARTITION BY region, banner, section_master, need_state
                               ORDER BY item_name NULLS FIRST, item_no) AS INTEGER) AS item_idx
FROM (SELECT DISTINCT c.region, c.banner, c.section_master, c.item_no, p.lvl5_name AS need_state, p.item_name
      FROM clean c LEFT JOIN product p USING (item_no))"""

TOP_ITEMS = f"""WITH {RESULT_VIEWS},
sm AS (
  SELECT store_physical_location_no, item_no, sum(selling_retail_amt) AS sales
  FROM lines GROUP BY ALL)
SELECT * FROM (
  SELECT region, banner, merged_cluster, section_master, need_state, item_no, total,
         CAST(row_number() OVER (PARTITION BY region, banner, merged_cluster, section_master, need_state
                                 ORDER BY total DESC, item_no) AS INTEGER) AS rank
  FROM (
    SELECT c.region, c.banner, sc.merged_cluster, c.section_master, p.lvl5_name AS need_state, c.item_no,
           CAST(sum(sm.sales) AS DECIMAL(38, 2)) AS total
    FROM sm
    JOIN loc ON trim(loc.store_physical_location_no) = trim(sm.store_physical_location_no)
    JOIN clean c ON c.store_no = loc.store_no AND c.item_no = sm.item_no
    JOIN store_cluster sc ON sc.store_no = c.store_no
    LEFT JOIN product p ON p.item_no = c.item_no
    GROUP BY ALL))
WHERE rank <= 5"""

QA_STOCKED_VS_SOLD = f"""WITH {RESULT_VIEWS},
sold AS (SELECT store_no, item_no FROM lines WHERE item_no IS NOT NULL AND store_no IS NOT NULL
         GROUP BY ALL HAVING sum(item_qty) > 0),
stocked AS (SELECT DISTINCT store_no, item_no FROM clean),
u AS (
  SELECT coalesce(s.store_no, p.store_no) AS store_no,
         CASE WHEN s.item_no IS NOT NULL AND p.item_no IS NOT NULL THEN 'both'
              WHEN s.item_no IS NOT NULL THEN 'sold_only' ELSE 'stocked_only' END AS cell
  FROM sold s FULL JOIN stocked p ON s.store_no = p.store_no AND s.item_no = p.item_no),
grid AS (SELECT DISTINCT store_no, unnest(['sold_only', 'stocked_only', 'both']) AS cell FROM u),
counted AS (SELECT store_no, cell, count(*) AS items FROM u GROUP BY ALL)
SELECT store_no, cell, items, share, cell <> 'both' AND share >= 0.8 AS flagged FROM (
  SELECT g.store_no, g.cell, coalesce(c.items, 0) AS items,
         coalesce(c.items, 0) / sum(coalesce(c.items, 0)) OVER (PARTITION BY g.store_no) AS share
  FROM grid g LEFT JOIN counted c USING (store_no, cell))"""

ENTITY_CONSISTENCY = """
WITH t AS (
  SELECT DISTINCT trim(store_physical_location_no) AS k, 'store_location' AS name FROM store_location
  UNION SELECT DISTINCT trim(store_physical_location_no), 'store_profile' FROM store_profile
  UNION SELECT DISTINCT trim(store_physical_location_no), 'reviewed_clusters' FROM reviewed_clusters)
SELECT k AS store_physical_location_no, list_sort(list(name)) AS present_in
FROM t WHERE k IS NOT NULL GROUP BY k HAVING count(*) < 3"""

MERGE_FEEDS = f"""WITH {PLANOGRAM_VIEWS}
SELECT store, section_name, item_no, release_date, facings, width, len AS length_section_inches, 'primary' AS feed
FROM p_raw WHERE facings IS NOT NULL
UNION ALL
SELECT store, section_name, item_no, release_date, facings, width, len, 'secondary' FROM s_raw WHERE facings IS NOT NULL"""

CLEAN_SECOND_FEED = f"""WITH {PLANOGRAM_VIEWS}
SELECT store, section_name, section_src, item_no, release_date, facings, width, CAST(len AS INTEGER) AS length_section_inches
FROM s_raw"""

LATEST_PLANOGRAM = f"""WITH {PLANOGRAM_VIEWS}
SELECT store, section_src, section_name, item_no, release_date, facings, width, len AS length_section_inches FROM p_lat
UNION ALL
SELECT store, section_src, section_name, item_no, release_date, facings, width, len FROM s_lat"""

IMPUTE_FACINGS = f"""WITH {PLANOGRAM_VIEWS}
SELECT l.store, l.section_name, l.item_no, coalesce(l.facings, d.fd) AS facings,
       l.facings IS NULL AND d.fd IS NOT NULL AS imputed,
       CASE WHEN l.facings IS NULL AND d.fd IS NOT NULL THEN b.donor_store END AS donor_store
FROM s_lat l LEFT JOIN best b USING (section_name, store)
LEFT JOIN donors d ON d.section_name = l.section_name AND d.donor_store = b.donor_store AND d.item_no = l.item_no"""

NEED_VIEWS = f"""{PLANOGRAM_VIEWS},
card_lines AS (
  SELECT l.*, c.region, c.banner, c.section_master
  FROM lines l JOIN clean c USING (store_no, item_no)
  WHERE l.item_sk IS NOT NULL AND l.customer_sk <> 1),
cards AS (
  SELECT DISTINCT substr(customer_card_sk, 2) AS card_key, customer_card_id
  FROM (SELECT *, max(drop_modified_date) OVER (PARTITION BY customer_card_sk) AS mx FROM card_history)
  WHERE drop_modified_date = mx AND customer_card_id <> '-2'),
resolved AS (
  SELECT DISTINCT l.region, l.banner, l.section_master, k.customer_card_id, l.transaction_rk, l.item_no
  FROM card_lines l JOIN cards k ON k.card_key = l.customer_card_sk),
after_visits AS (
  SELECT * FROM resolved WHERE customer_card_id IN (
    SELECT customer_card_id FROM resolved GROUP BY 1 HAVING count(DISTINCT transaction_rk) > 2)),
supported AS (
  SELECT * FROM after_visits WHERE item_no IN (
    SELECT item_no FROM after_visits GROUP BY 1 HAVING count(DISTINCT customer_card_id) > 0)),
spans AS (
  SELECT region, banner, section_master, customer_card_id, item_no, min(transaction_rk) AS lo, max(transaction_rk) AS hi
  FROM supported GROUP BY ALL),
pairs AS (
  SELECT a.region, a.banner, a.section_master, a.customer_card_id, a.item_no AS item_a, b.item_no AS item_b
  FROM spans a JOIN spans b USING (region, banner, section_master, customer_card_id)
  WHERE a.item_no <> b.item_no AND NOT (a.lo = a.hi AND b.lo = b.hi AND a.lo = b.lo)),
unordered AS (
  SELECT DISTINCT region, banner, section_master, customer_card_id,
         least(item_a, item_b) AS item_lo, greatest(item_a, item_b) AS item_hi
  FROM pairs),
section_items AS (
  SELECT region, banner, section_master, count(DISTINCT item) AS items
  FROM (SELECT region, banner, section_master, item_lo AS item FROM unordered
        UNION ALL SELECT region, banner, section_master, item_hi FROM unordered) GROUP BY ALL),
training AS (
  SELECT u.* FROM unordered u JOIN section_items s USING (region, banner, section_master) WHERE s.items >= 9)
"""

RESOLVE_CUSTOMERS = f"WITH {NEED_VIEWS} SELECT * FROM resolved"

SUPPORT_FILTERS = f"WITH {NEED_VIEWS} SELECT * FROM supported"

SUBSTITUTE_PAIRS = f"WITH {NEED_VIEWS} SELECT * FROM pairs"

CUSTOMER_SUBSTITUTE_PAIRS = SUBSTITUTE_PAIRS

TRAINING_PAIRS = f"WITH {NEED_VIEWS} SELECT * FROM training"

ITEM_VOCABULARY = f"""WITH {NEED_VIEWS}
SELECT region, banner, section_master, item_no, pairs,
       CAST(row_number() OVER (PARTITION BY region, banner, section_master ORDER BY pairs DESC, item_no) AS INTEGER) AS item_index
FROM (SELECT region, banner, section_master, item_no, count(*) AS pairs
      FROM (SELECT region, banner, section_master, item_lo AS item_no FROM training
            UNION ALL SELECT region, banner, section_master, item_hi FROM training) GROUP BY ALL)"""

ITEM_ATTRITION = f"""WITH {NEED_VIEWS},
base AS (SELECT DISTINCT region, banner, section_master, item_no FROM card_lines),
s1 AS (SELECT DISTINCT region, banner, section_master, item_no FROM resolved),
s2 AS (SELECT DISTINCT region, banner, section_master, item_no FROM after_visits),
s3 AS (SELECT DISTINCT region, banner, section_master, item_no FROM supported),
s4 AS (SELECT DISTINCT region, banner, section_master, item_a AS item_no FROM pairs)
SELECT b.region, b.banner, b.section_master, b.item_no,
       CASE WHEN s1.item_no IS NULL THEN 'card' WHEN s2.item_no IS NULL THEN 'visits'
            WHEN s3.item_no IS NULL THEN 'volume' ELSE 'pairing' END AS reason
FROM base b
LEFT JOIN s1 USING (region, banner, section_master, item_no)
LEFT JOIN s2 USING (region, banner, section_master, item_no)
LEFT JOIN s3 USING (region, banner, section_master, item_no)
LEFT JOIN s4 USING (region, banner, section_master, item_no)
WHERE s4.item_no IS NULL"""

# Store measures unpivoted into trade-area features (demographics by drive band and store sizes).
_FEATURE_COLUMNS = ", ".join([*DEMOGRAPHIC_COLUMNS, *STORE_MEASURE_COLUMNS])

FEATURE_VIEWS = f"""
density AS ({COMPETITOR_DENSITY}),
comp AS (
  SELECT bk AS banner_key,
         'comp_' || grouping || '_' || replace(lower(group_value), ' ', '_') || '_' || CAST(band_minutes AS VARCHAR) || 'min'
           AS feature,
         CAST(competitors AS DOUBLE) AS value
  FROM density),
base AS (
  SELECT lower(trim(region)) AS region, upper(trim(ban_name)) AS banner, banner_key, {_FEATURE_COLUMNS}
  FROM store_profile WHERE banner_key IN (SELECT banner_key FROM comp)),
demo AS (
  SELECT * FROM base UNPIVOT INCLUDE NULLS (value FOR feature IN ({_FEATURE_COLUMNS}))),
features AS (
  SELECT region, banner, banner_key, feature, CAST(value AS DOUBLE) AS value FROM demo
  UNION ALL
  SELECT b.region, b.banner, c.banner_key, c.feature, c.value
  FROM comp c JOIN (SELECT DISTINCT region, banner, banner_key FROM base) b USING (banner_key)),
filled AS (SELECT region, banner, banner_key, feature, coalesce(value, 0.0) AS value FROM features),
varying AS (SELECT region, banner, feature FROM filled GROUP BY ALL HAVING min(value) < max(value)),
ratios AS (
  SELECT f.region, f.banner, f.banner_key, f.feature,
         CASE WHEN d.feature IS NULL AND NOT regexp_matches(f.feature, '^households_(5|10|15)min$') THEN f.value
              ELSE f.value / nullif(d.value, 0) END AS value
  FROM filled f SEMI JOIN varying USING (region, banner, feature)
  LEFT JOIN filled d ON d.banner_key = f.banner_key
   AND regexp_matches(f.feature, '^households_(5|10|15)min$')
   AND d.feature = replace(f.feature, 'households_', 'pop_total_')),
scaled AS (
  SELECT region, banner, banner_key, feature,
         CASE WHEN value IS NULL THEN NULL
              WHEN max(value) OVER w = min(value) OVER w THEN 0.0
              ELSE (value - min(value) OVER w) / (max(value) OVER w - min(value) OVER w) END AS scaled
  FROM ratios WINDOW w AS (PARTITION BY region, banner, feature))
"""

STORE_FEATURES = f"WITH {FEATURE_VIEWS} SELECT * FROM features"

RATIO_FEATURES = f"WITH {FEATURE_VIEWS} SELECT * FROM ratios"

MINMAX_SCALE = f"WITH {FEATURE_VIEWS} SELECT * FROM scaled"

FEATURE_CORRELATION = f"""WITH {FEATURE_VIEWS},
target AS (SELECT banner_key, tot_wkly_sales / nullif(tot_sales_area, 0) AS y FROM store_profile),
j AS (SELECT s.*, t.y FROM scaled s JOIN target t USING (banner_key) WHERE s.scaled IS NOT NULL AND t.y IS NOT NULL)
SELECT region, banner, feature,
       CASE WHEN count(*) >= 2 AND stddev_pop(scaled) > 0 AND stddev_pop(y) > 0 THEN corr(scaled, y) END AS corr
FROM j GROUP BY region, banner, feature"""

CURVE_VIEWS = f"""{RESULT_VIEWS},
cal AS (
  SELECT DISTINCT calendar_dt, lower(trim(region_desc)) AS r,
         CAST(fiscal_year_no AS VARCHAR) || lpad(CAST(ad_week_no AS VARCHAR), 2, '0') AS year_wk
  FROM fiscal_calendar),
margins AS (
  SELECT item_no, national_banner_desc, year_wk, avg(e2e_margin) AS um
  FROM unit_margin WHERE e2e_margin IS NOT NULL GROUP BY ALL),
sm AS (
  SELECT l.store_physical_location_no, l.item_no, CAST(sum(l.selling_retail_amt) AS DECIMAL(38, 2)) AS sales,
         sum(l.item_qty * m.um) AS margin, sum(l.item_qty) AS units
  FROM (SELECT t.*, s.national_banner_desc AS line_banner FROM lines t
        LEFT JOIN store_location s USING (retail_outlet_location_sk)) l
  LEFT JOIN cal ON cal.calendar_dt = l.calendar_dt AND cal.r = lower(trim(l.region))
  LEFT JOIN margins m ON m.item_no = l.item_no AND m.national_banner_desc = l.line_banner AND m.year_wk = cal.year_wk
  GROUP BY l.store_physical_location_no, l.item_no),
keys AS (SELECT store_no, trim(store_physical_location_no) AS store_physical_location_no FROM loc),
obs AS (
  SELECT c.region, c.banner, c.section_master, c.store_no, k.store_physical_location_no, c.item_no, r.merged_cluster,
         p.lvl5_name AS need_state, c.facings,
         CAST(sm.sales AS DOUBLE) / 52.0 AS weekly_sales, sm.margin / 52.0 AS weekly_margin, sm.units / 52.0 AS weekly_units
  FROM sm
  JOIN keys k ON k.store_physical_location_no = sm.store_physical_location_no
  JOIN clean c ON c.store_no = k.store_no AND c.item_no = sm.item_no
  JOIN reviewed r ON r.store_physical_location_no = sm.store_physical_location_no
  LEFT JOIN product p ON p.item_no = c.item_no
  WHERE sm.sales > 0 AND c.facings IS NOT NULL),
betas AS (
  SELECT region, banner, section_master, merged_cluster, need_state, item_no, metric,
         sum(ln(1 + facings) * y) / nullif(sum(ln(1 + facings) * ln(1 + facings)), 0) AS beta
  FROM (SELECT *, 'sales' AS metric, weekly_sales AS y FROM obs
        UNION ALL SELECT *, 'margin', weekly_margin FROM obs WHERE weekly_margin IS NOT NULL)
  GROUP BY ALL),
plan AS (
  SELECT c.*, g.plan_group_id, g.merged_cluster, g.department, p.lvl5_name AS need_state,
         coalesce(k.facings, c.facings) AS planned_facings, c.facings AS current_facings,
         bs.beta AS sales_beta, bm.beta AS margin_beta
  FROM clean c
  JOIN groups g USING (store_no, section_master)
  LEFT JOIN consensus k ON k.plan_group_id = g.plan_group_id AND k.item_no = c.item_no
  LEFT JOIN product p ON p.item_no = c.item_no
  LEFT JOIN betas bs ON bs.metric = 'sales' AND bs.region = c.region AND bs.banner = c.banner
       AND bs.section_master = c.section_master AND bs.merged_cluster = g.merged_cluster
       AND bs.need_state = p.lvl5_name AND bs.item_no = c.item_no
  LEFT JOIN betas bm ON bm.metric = 'margin' AND bm.region = c.region AND bm.banner = c.banner
       AND bm.section_master = c.section_master AND bm.merged_cluster = g.merged_cluster
       AND bm.need_state = p.lvl5_name AND bm.item_no = c.item_no),
store_units AS (SELECT k.store_no, sm.item_no, sm.units FROM sm JOIN keys k USING (store_physical_location_no)),
group_units AS (
  SELECT g.plan_group_id, u.item_no, sum(u.units) AS group_units
  FROM store_units u JOIN (SELECT DISTINCT store_no, plan_group_id FROM groups) g USING (store_no) GROUP BY ALL),
marginal AS (
  SELECT p.store_no, p.section_master, p.need_state, p.item_no, p.current_facings AS facings, p.width, p.sales_beta,
         CASE WHEN p.current_facings >= 1 THEN p.sales_beta * (ln(1 + p.current_facings) - ln(p.current_facings)) END AS loss,
         CASE WHEN p.current_facings < 12 THEN p.sales_beta * (ln(p.current_facings + 2.0) - ln(1 + p.current_facings)) END AS gain,
         coalesce(gu.group_units, 0.0) AS group_units
  FROM (SELECT c.store_no, c.section_master, c.item_no, c.width, c.facings AS current_facings, a.lvl5_name AS need_state,
               b.beta AS sales_beta, g.plan_group_id
        FROM clean c JOIN keys k USING (store_no) JOIN reviewed r USING (store_physical_location_no)
        LEFT JOIN product a ON a.item_no = c.item_no
        JOIN betas b ON b.metric = 'sales' AND b.region = c.region AND b.banner = c.banner
             AND b.section_master = c.section_master AND b.merged_cluster = r.merged_cluster
             AND b.need_state = a.lvl5_name AND b.item_no = c.item_no
        LEFT JOIN groups g ON g.store_no = c.store_no AND g.section_master = c.section_master) p
  LEFT JOIN group_units gu USING (plan_group_id, item_no)
  WHERE p.sales_beta IS NOT NULL)
"""

ELASTICITY_OBSERVATIONS = f"""WITH {CURVE_VIEWS}
SELECT region, banner, section_master, store_physical_location_no, item_no, merged_cluster, need_state, facings,
       weekly_sales, weekly_margin, weekly_units FROM obs"""

CURVE_POINTS = f"""WITH {CURVE_VIEWS}
SELECT region, banner, section_master, merged_cluster, need_state, item_no, metric, facings, value,
       greatest(value, 0.0) AS value_alloc
FROM (SELECT b.*, f.facings, b.beta * ln(1 + f.facings) AS value
      FROM betas b CROSS JOIN (SELECT unnest(range(0, 13)) AS facings) f)"""

MARGINAL_VALUES = f"""WITH {CURVE_VIEWS}
SELECT store_no, section_master, need_state, item_no, facings, loss, gain, group_units FROM marginal"""

REMOVAL_ORDER = f"""WITH {CURVE_VIEWS},
r AS (
  SELECT *, row_number() OVER (PARTITION BY store_no, section_master, need_state
                               ORDER BY loss, group_units, item_no) AS round
  FROM marginal WHERE facings >= 1),
kept AS (
  SELECT * FROM (SELECT *, max(round) OVER (PARTITION BY store_no, section_master, need_state) AS last FROM r)
  WHERE NOT (round = last AND facings = 1))
SELECT store_no, section_master, need_state, item_no, loss,
       CAST(row_number() OVER (PARTITION BY store_no, section_master
                               ORDER BY round, loss, need_state NULLS FIRST, item_no) AS INTEGER) AS remove_rank
FROM kept"""

ADDITION_ORDER = f"""WITH {CURVE_VIEWS},
r AS (
  SELECT *, row_number() OVER (PARTITION BY store_no, section_master, need_state
                               ORDER BY gain DESC, group_units DESC, item_no) AS round
  FROM marginal WHERE facings < 12)
SELECT store_no, section_master, need_state, item_no, gain,
       CAST(row_number() OVER (PARTITION BY store_no, section_master
                               ORDER BY round, gain DESC, need_state NULLS FIRST, item_no) AS INTEGER) AS add_rank
FROM r"""

FACING_CHANGES = f"""WITH {CURVE_VIEWS}
SELECT store_no, section_master, count(*) AS items, count(*) FILTER (WHERE planned_facings = current_facings) AS unchanged,
       avg(planned_facings - current_facings) AS mean_change,
       (count(*) - count(*) FILTER (WHERE planned_facings = current_facings)) / count(*) AS changed_share
FROM plan GROUP BY store_no, section_master"""

QA_MAX_FACINGS = f"""WITH {CURVE_VIEWS}
SELECT items, over, over / items AS rate, CASE WHEN over / items <= 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT count(DISTINCT item_no) AS items, count(DISTINCT item_no) FILTER (WHERE facings > 13) AS over FROM consensus)"""

PRODUCTIVITY_KPIS = f"""WITH {CURVE_VIEWS},
p AS (
  SELECT *, coalesce(sales_beta, 0) * ln(1 + current_facings) AS cur_sales,
         coalesce(sales_beta, 0) * ln(1 + planned_facings) AS plan_sales,
         current_facings * width AS cs, planned_facings * width AS ps
  FROM plan),
g AS (
  SELECT CASE grouping(region, banner, merged_cluster, store_no, department, section_master)
              WHEN 10 THEN 'store-section' WHEN 9 THEN 'store-department' WHEN 5 THEN 'cluster-department'
              ELSE 'cluster' END AS level,
         region, banner, merged_cluster, store_no, department, section_master,
         sum(cur_sales) AS cur_value, sum(plan_sales) AS plan_value,
         CAST(sum(current_facings) AS BIGINT) AS cur_facings, CAST(sum(planned_facings) AS BIGINT) AS plan_facings,
         count(*) FILTER (WHERE planned_facings > 0) AS plan_items, sum(cs) AS cur_space, sum(ps) AS plan_space
  FROM p
  GROUP BY GROUPING SETS ((region, banner, store_no, section_master), (region, banner, store_no, department),
                          (region, banner, merged_cluster, department), (region, banner, merged_cluster)))
SELECT *, plan_value / nullif(plan_space / 12.0, 0) AS value_per_foot,
       plan_value / nullif(plan_facings, 0) AS value_per_facing,
       plan_value / nullif(cur_value, 0) - 1.0 AS value_change
FROM g"""

QA_UNIT_SHARE = f"""WITH {CURVE_VIEWS},
p AS (SELECT p.store_no, p.need_state, p.item_no, p.planned_facings, coalesce(u.units, 0.0) AS units
      FROM plan p LEFT JOIN store_units u USING (store_no, item_no)),
s AS (SELECT *, sum(planned_facings) OVER w AS fs, sum(units) OVER w AS us
      FROM p WINDOW w AS (PARTITION BY store_no, need_state))
SELECT store_no, need_state, item_no,
       CASE WHEN fs = 0 THEN CASE WHEN planned_facings = 0 THEN 1.0 END ELSE planned_facings / fs END AS facing_share,
       CASE WHEN us = 0 THEN CASE WHEN units = 0 THEN 1.0 END ELSE units / us END AS unit_share,
       coalesce(abs((CASE WHEN fs = 0 THEN CASE WHEN planned_facings = 0 THEN 1.0 END ELSE planned_facings / fs END)
                    - (CASE WHEN us = 0 THEN CASE WHEN units = 0 THEN 1.0 END ELSE units / us END)) <= 0.15, false) AS within
FROM s"""

REPLICATE_BEST_PLAN = f"""WITH {CURVE_VIEWS},
variants AS (SELECT DISTINCT region, banner, merged_cluster, department, section_master, plan_group_id FROM groups),
valued AS (
  SELECT v.*, coalesce(x.value, 0.0) AS value FROM variants v
  LEFT JOIN (SELECT plan_group_id, sum(coalesce(sales_beta, 0) * ln(1 + planned_facings)) AS value
             FROM plan GROUP BY 1) x USING (plan_group_id)),
best_variant AS (
  SELECT region, banner, merged_cluster, department, section_master, plan_group_id AS source_plan_group_id FROM (
    SELECT *, row_number() OVER (PARTITION BY region, banner, merged_cluster, department, section_master
                                 ORDER BY value DESC, plan_group_id DESC) AS rn FROM valued) WHERE rn = 1)
SELECT v.plan_group_id, k.item_no, k.facings, b.source_plan_group_id
FROM variants v JOIN best_variant b USING (region, banner, merged_cluster, department, section_master)
JOIN consensus k ON k.plan_group_id = b.source_plan_group_id"""

CANDIDATE_ASSORTMENT = f"""WITH {CURVE_VIEWS},
p AS (SELECT c.*, sc.merged_cluster, pr.lvl5_name AS need_state FROM clean c JOIN store_cluster sc USING (store_no)
      LEFT JOIN product pr ON pr.item_no = c.item_no),
stocked AS (
  SELECT DISTINCT p.region, p.banner, p.section_master, p.merged_cluster, p.need_state, p.item_no FROM p
  JOIN betas b ON b.metric = 'sales' AND b.beta IS NOT NULL AND b.region = p.region AND b.banner = p.banner
   AND b.section_master = p.section_master AND b.merged_cluster = p.merged_cluster
   AND b.need_state = p.need_state AND b.item_no = p.item_no),
store_sections AS (SELECT DISTINCT store_no, region, banner, merged_cluster, section_master FROM p)
SELECT s.store_no, s.merged_cluster, s.section_master, k.item_no,
       CAST(coalesce(c.facings, 0) AS INTEGER) AS current_facings, c.facings IS NULL AS new
FROM store_sections s JOIN stocked k USING (region, banner, merged_cluster, section_master)
LEFT JOIN clean c ON c.store_no = s.store_no AND c.item_no = k.item_no"""

UNIT_SHARE_BOUNDS = f"""WITH {CURVE_VIEWS},
p AS (
  SELECT c.region, c.banner, sc.merged_cluster, c.section_master, pr.lvl5_name AS need_state, c.item_no,
         coalesce(sm.units, 0.0) AS units
  FROM clean c JOIN store_cluster sc USING (store_no)
  JOIN keys k ON k.store_no = c.store_no
  LEFT JOIN product pr ON pr.item_no = c.item_no
  LEFT JOIN sm ON sm.store_physical_location_no = k.store_physical_location_no AND sm.item_no = c.item_no),
a AS (SELECT region, banner, merged_cluster, section_master, need_state, item_no, avg(units) AS avg_units FROM p GROUP BY ALL)
SELECT *, greatest(0.0, share - 0.15) AS lower, least(1.0, share + 0.15) AS upper FROM (
  SELECT *, CAST(round_even(CAST(avg_units / nullif(sum(avg_units) OVER (PARTITION BY region, banner, merged_cluster,
                 section_master, need_state), 0) AS DECIMAL(38, 18)), 3) AS DOUBLE) AS share
  FROM a)"""

SCAN_REGIONAL = "SELECT * FROM txn_item WHERE lower(trim(region)) IN ('north', 'east')"

SCOPE_FILTER = f"""WITH {PLANOGRAM_VIEWS}
SELECT store_no, region, banner, department, section_master, item_no, facings FROM dept
WHERE region IN ('north') AND department IN ('Dairy', 'Frozen')"""


def _missing(column: str, kind: str) -> str:
    if kind == "double":
        return f"{column} IS NULL OR isnan({column})"
    if kind == "string":
        return f"{column} IS NULL OR trim({column}) = '' OR lower(trim({column})) IN ('null', 'nan', 'none', 'na')"
    return f"{column} IS NULL"


INVALID_VALUES = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {_missing(f.name, f.dataType.typeName())}) AS missing, "
    f"100.0 * (count(*) - count(*) FILTER (WHERE {_missing(f.name, f.dataType.typeName())})) / count(*) AS valid_pct FROM pog_primary"
    for f in SCHEMAS["pog_primary"].fields
)

CONTRACT_REPORT = """
WITH s AS (SELECT *, count(*) OVER (PARTITION BY retail_outlet_location_sk) AS kc FROM store_location)
SELECT 'unique:retail_outlet_location_sk' AS rule, count(*) FILTER (WHERE kc > 1) AS failing FROM s
UNION ALL SELECT 'not_null:store_no', count(*) FILTER (WHERE store_no IS NULL) FROM s
UNION ALL SELECT 'not_null:store_physical_location_no', count(*) FILTER (WHERE store_physical_location_no IS NULL) FROM s
UNION ALL SELECT 'pattern:active_status_cd',
  count(*) FILTER (WHERE active_status_cd IS NOT NULL AND NOT regexp_full_match(active_status_cd, '[AI]')) FROM s
UNION ALL SELECT 'pattern:region_desc',
  count(*) FILTER (WHERE region_desc IS NOT NULL AND NOT regexp_full_match(region_desc, '(north|south|east|west)')) FROM s
UNION ALL SELECT 'pattern:national_banner_cd',
  count(*) FILTER (WHERE national_banner_cd IS NOT NULL AND NOT regexp_full_match(national_banner_cd, '[A-Z]{2}')) FROM s
UNION ALL SELECT 'min_rows:1', CASE WHEN count(*) >= 1 THEN 0 ELSE 1 END FROM s
"""
CONTRACT_REPORT = f"SELECT rule, failing, failing = 0 AS passed FROM ({CONTRACT_REPORT})"

ENTITY_COUNTS = """
WITH l AS (
  SELECT lower(trim(t.region)) AS region, s.national_banner_desc AS banner, s.store_no, t.item_sk, t.customer_sk
  FROM txn_item t LEFT JOIN store_location s USING (retail_outlet_location_sk))
SELECT CASE grouping(region, banner) WHEN 0 THEN 'scope' WHEN 1 THEN 'region' ELSE 'overall' END AS level,
       region, banner, count(*) AS lines, count(DISTINCT store_no) AS stores, count(DISTINCT item_sk) AS items,
       count(DISTINCT customer_sk) AS customers,
       list_sort(list(DISTINCT item_sk) FILTER (WHERE item_sk IS NOT NULL))[1:5] AS examples
FROM l GROUP BY GROUPING SETS ((region, banner), (region), ())"""

TRANSLATE_SECTIONS = f"""WITH {PLANOGRAM_VIEWS}
SELECT x.store, x.section_src, r.section_master, r.in_scope
FROM (SELECT DISTINCT s.store, s.section_src, loc.region, loc.banner FROM s_imp s JOIN loc ON loc.store_no = s.store) x
LEFT JOIN rules r ON r.r_region = lower(trim(x.region)) AND r.r_banner = upper(trim(x.banner)) AND r.section_name_src = x.section_src"""

OVERRIDE_SECTIONS = f"""WITH {PLANOGRAM_VIEWS}
SELECT x.store, x.section_src, coalesce(r.section_master, x.section_src) AS section_master, r.section_master IS NOT NULL AS mapped
FROM (SELECT DISTINCT p.store, p.section_src, loc.region, loc.banner FROM p_lat p JOIN loc ON loc.store_no = p.store) x
LEFT JOIN rules r ON r.r_region = lower(trim(x.region)) AND r.r_banner = upper(trim(x.banner)) AND r.section_name_src = x.section_src
WHERE coalesce(r.in_scope, true)"""

CASE_PACK_AND_PRODUCT = f"""WITH {RESULT_VIEWS},
modes AS (
  SELECT item_no, casepack FROM (
    SELECT item_no, casepack, row_number() OVER (PARTITION BY item_no ORDER BY count(*) DESC, casepack) AS rn
    FROM (SELECT ltrim(stockcode, '0') AS item_no, casepack FROM pog_primary)
    WHERE casepack IS NOT NULL GROUP BY item_no, casepack) WHERE rn = 1)
SELECT c.store_no, c.item_no,
       CAST(CASE WHEN c.feed = 'primary' THEN own.casepack ELSE m.casepack END AS INTEGER) AS casepack,
       p.upc_no, p.item_uom_cd
FROM clean c
LEFT JOIN p_lat own ON own.store = c.store_no AND own.item_no = c.item_no
LEFT JOIN modes m ON m.item_no = c.item_no
LEFT JOIN product p ON p.item_no = c.item_no"""

SALES_SUMMARIES = f"""WITH {RESULT_VIEWS},
s AS (
  SELECT c.region, c.banner, c.section_master, p.lvl5_name AS need_state, l.selling_retail_amt
  FROM lines l JOIN clean c USING (store_no, item_no) LEFT JOIN product p ON p.item_no = l.item_no
  WHERE l.item_sk IS NOT NULL)
SELECT CASE WHEN grouping(need_state) = 0 THEN 'need_state' ELSE 'section' END AS level,
       region, banner, section_master, need_state, CAST(sum(selling_retail_amt) AS DECIMAL(38, 2)) AS sales
FROM s GROUP BY GROUPING SETS ((region, banner, section_master), (region, banner, section_master, need_state))"""

STORE_OVERVIEW = f"""WITH kpis AS ({BASKET_KPIS})
SELECT p.store_physical_location_no, p.banner_key, p.region, p.ban_name, p.city, p.postal_cod, r.merge_cluster,
       k.visits, k.sales, k.spend_per_visit
FROM store_profile p
LEFT JOIN (SELECT store_physical_location_no, min(merge_cluster) AS merge_cluster FROM reviewed_clusters GROUP BY 1) r
  USING (store_physical_location_no)
LEFT JOIN kpis k USING (store_physical_location_no)"""

EXPORT_STORE_REPORT = STORE_OVERVIEW

COMPLETE_DISTANCES = f"""WITH aff AS ({SECTION_ASSOCIATION_DISTANCES}),
bs AS ({BASKET_SECTIONS}),
idx AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY region, banner, department ORDER BY section_master) - 1 AS INTEGER) AS idx
  FROM (SELECT DISTINCT region, banner, department, section_master FROM bs)),
mx AS (SELECT region, banner, department, max(distance) AS mx FROM aff GROUP BY ALL)
SELECT a.region, a.banner, a.department, a.section_master AS section_a, b.section_master AS section_b,
       a.idx AS index_a, b.idx AS index_b, coalesce(f.distance, m.mx) AS distance, f.distance IS NOT NULL AS observed
FROM idx a JOIN idx b ON a.region = b.region AND a.banner = b.banner AND a.department = b.department
LEFT JOIN aff f ON f.region = a.region AND f.banner = a.banner AND f.department = a.department
  AND f.section_a = a.section_master AND f.section_b = b.section_master
LEFT JOIN mx m ON m.region = a.region AND m.banner = a.banner AND m.department = a.department
WHERE a.section_master <> b.section_master"""

PLANOGRAM_DEVIATION_SCREEN = f"""WITH adh AS ({ADHERENT_PLANOGRAMS}),
{RESULT_VIEWS}
SELECT c.region, c.banner, c.section_master, sc.merged_cluster, p.lvl5_name AS need_state,
       count(DISTINCT c.store_no) AS adherent_stores
FROM clean c
SEMI JOIN (SELECT store_no, section_master FROM adh WHERE adherent) a USING (store_no, section_master)
JOIN product p ON p.item_no = c.item_no
JOIN store_cluster sc ON sc.store_no = c.store_no
GROUP BY ALL HAVING count(DISTINCT c.store_no) >= 5"""

ATTRIBUTE_INDEX = f"""WITH {PLANOGRAM_VIEWS},
b AS (
  SELECT r.merge_cluster, l.transaction_rk, pd.brand_eng_nm AS brand
  FROM lines l
  JOIN (SELECT trim(store_physical_location_no) AS store_physical_location_no, merge_cluster
        FROM reviewed_clusters QUALIFY row_number() OVER (PARTITION BY trim(store_physical_location_no) ORDER BY merge_cluster) = 1) r
    ON r.store_physical_location_no = l.store_physical_location_no
  JOIN product_dim pd ON pd.item_sk = l.item_sk
  WHERE l.item_no IS NOT NULL),
cl AS (SELECT merge_cluster, count(DISTINCT transaction_rk) AS cb FROM b GROUP BY 1),
tot AS (SELECT count(DISTINCT transaction_rk) AS t FROM b),
inc AS (SELECT merge_cluster, brand, count(DISTINCT transaction_rk) AS cn FROM b WHERE brand IS NOT NULL GROUP BY ALL),
ov AS (SELECT brand, count(DISTINCT transaction_rk) AS onn FROM b WHERE brand IS NOT NULL GROUP BY ALL),
j AS (
  SELECT i.merge_cluster, i.brand, i.cn / cl.cb AS cluster_share, ov.onn / tot.t AS overall_share
  FROM inc i JOIN cl USING (merge_cluster) JOIN ov USING (brand) CROSS JOIN tot),
r AS (
  SELECT *, 100.0 * cluster_share / nullif(overall_share, 0) AS index FROM j),
k AS (
  SELECT *, rank() OVER (PARTITION BY merge_cluster ORDER BY index DESC) AS ir,
         rank() OVER (PARTITION BY merge_cluster ORDER BY cluster_share DESC) AS sr FROM r)
SELECT merge_cluster, brand, cluster_share, overall_share, index,
       CAST(dense_rank() OVER (PARTITION BY merge_cluster ORDER BY 7 * ir + 3 * sr) AS INTEGER) AS composite_rank
FROM k"""

FACING_OPTIONS = f"""WITH cand AS ({CANDIDATE_ASSORTMENT}),
caps AS ({FACING_CAPS}),
pts AS ({CURVE_POINTS}),
{RESULT_VIEWS}
SELECT c.store_no, c.item_no, f.facings, f.facings * w.width AS option_width, coalesce(p.value_alloc, 0.0) AS value
FROM cand c
JOIN (SELECT DISTINCT store_no, region, banner FROM clean) sc ON sc.store_no = c.store_no
JOIN caps k ON k.region = sc.region AND k.banner = sc.banner AND k.section_master = c.section_master
JOIN widths w ON w.item_no = c.item_no AND w.width IS NOT NULL
JOIN product pr ON pr.item_no = c.item_no
CROSS JOIN LATERAL (SELECT unnest(range(0, k.cap + 1)) AS facings) f
LEFT JOIN pts p ON p.metric = 'sales' AND p.region = sc.region AND p.banner = sc.banner
  AND p.section_master = c.section_master AND p.merged_cluster = c.merged_cluster
  AND p.need_state = pr.lvl5_name AND p.item_no = c.item_no AND p.facings = f.facings"""

FACING_STEP_ORDER = f"""WITH {CURVE_VIEWS},
m AS (SELECT * FROM marginal WHERE facings >= 1),
steps AS (
  SELECT m.*, 'remove' AS direction, k.k AS step_facings FROM m, LATERAL (SELECT unnest(range(1, m.facings + 1)) AS k) k
  UNION ALL
  SELECT m.*, 'add', k.k FROM m, LATERAL (SELECT unnest(range(m.facings + 1, 13)) AS k) k WHERE m.facings < 12),
valued AS (
  SELECT *, sales_beta * (ln(1 + step_facings) - ln(step_facings)) AS value,
         CASE WHEN direction = 'add' THEN -(sales_beta * (ln(1 + step_facings) - ln(step_facings)))
              ELSE sales_beta * (ln(1 + step_facings) - ln(step_facings)) END AS signed
  FROM steps),
r AS (
  SELECT *, row_number() OVER (PARTITION BY store_no, section_master, direction, need_state
                               ORDER BY signed, item_no, step_facings) AS round,
         count(*) OVER (PARTITION BY store_no, section_master, direction, need_state) AS last
  FROM valued)
SELECT store_no, section_master, direction, need_state, item_no, step_facings, value, width,
       CAST(row_number() OVER (PARTITION BY store_no, section_master, direction
                               ORDER BY round, signed, need_state NULLS FIRST, item_no, step_facings) AS INTEGER) AS step_rank
FROM r WHERE NOT (direction = 'remove' AND round = last)"""

SECTION_ORDER = f"""WITH steps AS ({FACING_STEP_ORDER}),
{RESULT_VIEWS},
run AS (
  SELECT s.*, sh.space_per_break_new,
         sum(s.width) OVER (PARTITION BY s.store_no, s.section_master, s.direction ORDER BY s.step_rank
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM steps s JOIN shelves sh USING (store_no, section_master)),
v AS (
  SELECT r.store_no, r.section_master, b.department,
         coalesce(sum(value) FILTER (WHERE direction = 'remove' AND running < space_per_break_new), 0.0) AS remove_value,
         coalesce(sum(value) FILTER (WHERE direction = 'add' AND running < space_per_break_new), 0.0) AS add_value
  FROM run r JOIN breaks b USING (store_no, section_master) GROUP BY ALL)
SELECT store_no, department, section_master, remove_value, add_value,
       CAST(rank() OVER (PARTITION BY store_no, department ORDER BY remove_value) AS INTEGER) AS remove_rank,
       CAST(rank() OVER (PARTITION BY store_no, department ORDER BY add_value DESC) AS INTEGER) AS add_rank
FROM v"""

PROJECTED_LIFT = f"""WITH {CURVE_VIEWS},
selling AS (
  SELECT c.store_no, c.section_master, count(*) FILTER (WHERE s.sales > 0) / count(*) AS selling_share
  FROM clean c
  LEFT JOIN (SELECT store_no, item_no, sum(selling_retail_amt) AS sales FROM lines GROUP BY ALL) s USING (store_no, item_no)
  GROUP BY ALL),
kept AS (
  SELECT store_no, section_master FROM shelves JOIN selling USING (store_no, section_master)
  WHERE abs(deviation) <= 0.1 AND selling_share >= 0.9),
g AS (
  SELECT store_no, section_master,
         sum(sales_beta * ln(1 + current_facings)) AS sales_cur, sum(sales_beta * ln(1 + planned_facings)) AS sales_plan,
         sum(margin_beta * ln(1 + current_facings)) AS margin_cur, sum(margin_beta * ln(1 + planned_facings)) AS margin_plan
  FROM plan SEMI JOIN kept USING (store_no, section_master) GROUP BY ALL)
SELECT *, sales_plan / nullif(sales_cur, 0) - 1.0 AS sales_lift, margin_plan / nullif(margin_cur, 0) - 1.0 AS margin_lift
FROM g"""

PENETRATION_INDEX = f"""WITH {CURVE_VIEWS},
o AS (SELECT obs.*, d.department FROM obs JOIN dept d USING (store_no, item_no)),
c AS (
  SELECT region, banner, merged_cluster, department, need_state,
         sum(weekly_sales) / nullif(sum(sum(weekly_sales)) OVER (PARTITION BY region, banner, merged_cluster, department), 0) AS cs,
         sum(weekly_margin) / nullif(sum(sum(weekly_margin)) OVER (PARTITION BY region, banner, merged_cluster, department), 0) AS cm,
         sum(facings) / nullif(sum(sum(facings)) OVER (PARTITION BY region, banner, merged_cluster, department), 0) AS cf
  FROM o GROUP BY region, banner, merged_cluster, department, need_state),
s AS (
  SELECT region, banner, department, need_state,
         sum(weekly_sales) / nullif(sum(sum(weekly_sales)) OVER (PARTITION BY region, banner, department), 0) AS ss,
         sum(weekly_margin) / nullif(sum(sum(weekly_margin)) OVER (PARTITION BY region, banner, department), 0) AS sm_,
         sum(facings) / nullif(sum(sum(facings)) OVER (PARTITION BY region, banner, department), 0) AS sf
  FROM o GROUP BY region, banner, department, need_state),
j AS (
  SELECT c.region, c.banner, c.merged_cluster, c.department, c.need_state,
         c.cs / nullif(s.ss, 0) AS sales_index, c.cm / nullif(s.sm_, 0) AS margin_index, c.cf / nullif(s.sf, 0) AS facings_index
  FROM c JOIN s ON s.region = c.region AND s.banner = c.banner AND s.department = c.department AND s.need_state = c.need_state)
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY region, banner, merged_cluster, department
                                    ORDER BY round(sales_index, 9) DESC NULLS LAST, need_state) AS INTEGER) AS rank FROM j)
WHERE rank <= 5"""

DEMAND_VIEWS = f"""{RESULT_VIEWS},
sl AS (
  SELECT l.*, c.region, c.banner, c.section_master
  FROM lines l JOIN clean c USING (store_no, item_no) WHERE l.item_sk IS NOT NULL),
wsec AS (
  SELECT region, banner, section_master,
         count(*) FILTER (WHERE item_weight IS NOT NULL AND item_weight <> 0) / count(*) >= 0.95 AS weighed
  FROM sl GROUP BY region, banner, section_master),
xs AS (
  SELECT sl.*, greatest(CASE WHEN w.weighed THEN coalesce(item_weight, 0.0) ELSE coalesce(item_qty, 0.0) END, 0.0) AS x
  FROM sl JOIN wsec w USING (region, banner, section_master)
  WHERE NOT (w.weighed AND coalesce(item_weight, 0.0) = 0)),
caps AS (SELECT region, banner, section_master, quantile_disc(x, 0.95) AS cap FROM xs GROUP BY region, banner, section_master),
demand AS (
  SELECT xs.region, xs.banner, xs.section_master, xs.store_no, xs.transaction_rk, xs.item_no, least(xs.x, caps.cap) AS demand
  FROM xs JOIN caps USING (region, banner, section_master)),
mix AS (
  SELECT region, banner, store_no, section_master, need_state, ns_demand,
         ns_demand / nullif(sum(ns_demand) OVER (PARTITION BY store_no, section_master), 0) AS ns_share,
         sum(ns_demand) OVER (PARTITION BY store_no, section_master)
           / nullif(sum(ns_demand) OVER (PARTITION BY store_no), 0) AS section_share
  FROM (SELECT d.region, d.banner, d.store_no, d.section_master, p.lvl5_name AS need_state, sum(d.demand) AS ns_demand
        FROM demand d LEFT JOIN product p ON p.item_no = d.item_no
        GROUP BY d.region, d.banner, d.store_no, d.section_master, p.lvl5_name)),
members AS (
  SELECT region, banner, store, cluster FROM (
    SELECT lower(trim(region)) AS region, upper(trim(banner)) AS banner, trim(store_physical_location_no) AS store,
           internal_cluster AS cluster,
           row_number() OVER (PARTITION BY trim(store_physical_location_no) ORDER BY internal_cluster) AS rn
    FROM reviewed_clusters) WHERE rn = 1),
vals AS (
  SELECT m.region, m.banner, k.store_physical_location_no AS store, m.section_master, m.need_state, m.ns_share, m.section_share
  FROM mix m JOIN (SELECT store_no, trim(store_physical_location_no) AS store_physical_location_no FROM loc) k USING (store_no)),
profile_input AS (
  SELECT 'section' AS level, region, banner, store, section_master, CAST(NULL AS VARCHAR) AS need_state, section_share AS x
  FROM (SELECT DISTINCT region, banner, store, section_master, section_share FROM vals)
  UNION ALL
  SELECT 'need_state', region, banner, store, section_master, need_state, ns_share FROM vals),
v AS (SELECT p.*, m.cluster FROM profile_input p JOIN members m USING (region, banner, store)),
nc AS (SELECT region, banner, cluster, count(*) AS n FROM members GROUP BY ALL),
ns_ AS (SELECT region, banner, count(*) AS nn FROM members GROUP BY ALL),
pc AS (SELECT level, region, banner, cluster, section_master, need_state, sum(x) AS s1, sum(x * x) AS s2
       FROM v GROUP BY level, region, banner, cluster, section_master, need_state),
ps AS (SELECT level, region, banner, section_master, need_state, sum(x) AS t1, sum(x * x) AS t2
       FROM v GROUP BY level, region, banner, section_master, need_state),
profile AS (
  SELECT g.region, g.banner, g.cluster AS internal_cluster, g.level, g.section_master, g.need_state,
         100.0 * (coalesce(pc.s1, 0) / g.n) / nullif(g.t1 / g.nn, 0) AS index_mean,
         100.0 * CASE WHEN g.n > 1 THEN sqrt(greatest((coalesce(pc.s2, 0) - coalesce(pc.s1, 0) ^ 2 / g.n) / (g.n - 1), 0)) END
           / nullif(CASE WHEN g.nn > 1 THEN sqrt(greatest((g.t2 - g.t1 ^ 2 / g.nn) / (g.nn - 1), 0)) END, 0) AS index_std
  FROM (SELECT ps.*, nc.cluster, nc.n, ns_.nn FROM ps JOIN nc USING (region, banner) JOIN ns_ USING (region, banner)) g
  LEFT JOIN pc ON pc.level = g.level AND pc.region = g.region AND pc.banner = g.banner AND pc.cluster = g.cluster
   AND pc.section_master = g.section_master AND pc.need_state IS NOT DISTINCT FROM g.need_state)
"""

CAP_OUTLIERS = f"WITH {DEMAND_VIEWS} SELECT * FROM demand"

DEMAND_MIX = f"WITH {DEMAND_VIEWS} SELECT * FROM mix"

INTERNAL_PROFILE = f"WITH {DEMAND_VIEWS} SELECT * FROM profile"

SECTION_DRIVERS = f"""WITH {DEMAND_VIEWS},
sales AS (
  SELECT region, banner, section_master, sum(selling_retail_amt) AS sales FROM sl GROUP BY region, banner, section_master),
j AS (
  SELECT p.region, p.banner, p.internal_cluster, p.section_master,
         CASE WHEN round(p.index_mean, 9) > 100 THEN 'over' ELSE 'under' END AS direction,
         CASE WHEN p.index_std IS NULL OR p.index_std = 0 THEN abs(100 - p.index_mean)
              ELSE abs(100 - p.index_mean) / p.index_std END AS score,
         s.sales_rank
  FROM profile p
  LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY region, banner ORDER BY sales DESC, section_master) AS sales_rank
             FROM sales) s USING (region, banner, section_master)
  WHERE p.level = 'section'),
r AS (
  SELECT *, CASE WHEN coalesce(sales_rank <= 50, false) THEN dense_rank() OVER (
              PARTITION BY region, banner, internal_cluster, direction, coalesce(sales_rank <= 50, false)
              ORDER BY round(score, 9) DESC) END AS r0
  FROM j)
SELECT region, banner, internal_cluster, section_master, direction, score,
       CAST(coalesce(r0, coalesce(max(r0) OVER (PARTITION BY region, banner, internal_cluster, direction), 0) + 1) AS INTEGER)
         AS driver_rank
FROM r"""

FIT_DIAGNOSTICS = f"""WITH {CURVE_VIEWS},
rows_ AS (
  SELECT o.region, o.banner, o.section_master, o.merged_cluster, o.need_state, o.item_no, m.metric, m.y,
         m.y - b.beta * ln(1 + o.facings) AS e
  FROM obs o
  CROSS JOIN LATERAL (SELECT 'sales' AS metric, o.weekly_sales AS y UNION ALL SELECT 'margin', o.weekly_margin) m
  JOIN betas b ON b.region = o.region AND b.banner = o.banner AND b.section_master = o.section_master
   AND b.merged_cluster = o.merged_cluster AND b.need_state = o.need_state AND b.item_no = o.item_no AND b.metric = m.metric
  WHERE m.y IS NOT NULL),
post AS (
  SELECT 'posterior' AS level, region, banner, section_master, merged_cluster, need_state, item_no, metric,
         count(*) AS n_obs, sum(e * e) AS sse, sum(y * y) - sum(y) * sum(y) / count(*) AS sst
  FROM rows_ GROUP BY region, banner, section_master, merged_cluster, need_state, item_no, metric),
prior AS (
  SELECT 'prior' AS level, region, banner, section_master, CAST(NULL AS VARCHAR) AS merged_cluster,
         CAST(NULL AS VARCHAR) AS need_state, CAST(NULL AS VARCHAR) AS item_no, metric,
         count(*) AS n_obs, sum(e * e) AS sse, sum(y * y) - sum(y) * sum(y) / count(*) AS sst
  FROM rows_ GROUP BY region, banner, section_master, metric),
fits AS (
  SELECT level, region, banner, section_master, merged_cluster, need_state, item_no, metric, n_obs,
         CASE WHEN abs(sst) > 1e-12 THEN 1.0 - sse / sst END AS r2, sqrt(sse / n_obs) AS rmse
  FROM (SELECT * FROM post UNION ALL SELECT * FROM prior))
SELECT * FROM fits WHERE level = 'prior' OR r2 IS NULL OR r2 >= -1e-9"""

AVERAGE_CURVES = f"""WITH {CURVE_VIEWS},
cells AS (
  SELECT DISTINCT c.region, c.banner, c.section_master, sc.merged_cluster, p.lvl5_name AS need_state, c.item_no, m.metric
  FROM clean c JOIN store_cluster sc USING (store_no) LEFT JOIN product p ON p.item_no = c.item_no
  CROSS JOIN (SELECT unnest(['sales', 'margin']) AS metric) m),
nsm AS (SELECT region, banner, section_master, need_state, metric, avg(beta) AS b FROM betas GROUP BY ALL),
secm AS (SELECT region, banner, section_master, metric, avg(beta) AS b FROM betas GROUP BY ALL)
SELECT c.*, coalesce(o.beta, n.b, s.b) AS beta,
       CASE WHEN o.beta IS NOT NULL THEN 'own' WHEN n.b IS NOT NULL THEN 'need_state' WHEN s.b IS NOT NULL THEN 'section' END
         AS source
FROM cells c
LEFT JOIN betas o ON o.region = c.region AND o.banner = c.banner AND o.section_master = c.section_master
 AND o.merged_cluster = c.merged_cluster AND o.need_state = c.need_state AND o.item_no = c.item_no AND o.metric = c.metric
LEFT JOIN nsm n ON n.region = c.region AND n.banner = c.banner AND n.section_master = c.section_master
 AND n.need_state = c.need_state AND n.metric = c.metric
LEFT JOIN secm s ON s.region = c.region AND s.banner = c.banner AND s.section_master = c.section_master AND s.metric = c.metric"""

CLUSTER_SIMILARITY = f"""WITH {DEMAND_VIEWS},
{FEATURE_VIEWS},
rv AS (
  SELECT region, banner, store, internal_cluster, external_cluster, merge_cluster FROM (
    SELECT lower(trim(region)) AS region, upper(trim(banner)) AS banner, trim(store_physical_location_no) AS store,
           internal_cluster, external_cluster, merge_cluster,
           row_number() OVER (PARTITION BY trim(store_physical_location_no) ORDER BY merge_cluster) AS rn
    FROM reviewed_clusters) WHERE rn = 1),
imix AS (SELECT store, section_master || chr(1) || coalesce(need_state, '') AS feature, coalesce(ns_share, 0.0) AS v FROM vals),
escaled AS (
  SELECT sp.store_physical_location_no AS store, f.feature,
         coalesce(CASE WHEN f.value IS NULL THEN NULL
                       WHEN max(f.value) OVER w = min(f.value) OVER w THEN 0.0
                       ELSE (f.value - min(f.value) OVER w) / (max(f.value) OVER w - min(f.value) OVER w) END, 0.0) AS v
  FROM features f JOIN store_profile sp USING (banner_key) WINDOW w AS (PARTITION BY f.feature)),
icent AS (
  SELECT r.region, r.banner, r.internal_cluster AS id, i.feature, sum(i.v) / any_value(n.n) AS v
  FROM imix i JOIN rv r USING (store)
  JOIN (SELECT region, banner, internal_cluster, count(*) AS n FROM rv GROUP BY ALL) n
    ON n.region = r.region AND n.banner = r.banner AND n.internal_cluster = r.internal_cluster
  GROUP BY r.region, r.banner, r.internal_cluster, i.feature),
ecent AS (
  SELECT r.region, r.banner, r.external_cluster AS id, e.feature, sum(e.v) / any_value(n.n) AS v
  FROM escaled e JOIN rv r USING (store)
  JOIN (SELECT region, banner, external_cluster, count(*) AS n FROM rv GROUP BY ALL) n
    ON n.region = r.region AND n.banner = r.banner AND n.external_cluster = r.external_cluster
  GROUP BY r.region, r.banner, r.external_cluster, e.feature),
icos AS (
  SELECT a.region, a.banner, a.id AS ia, b.id AS ib,
         sum(a.v * b.v) / nullif(any_value(na.nrm) * any_value(nb.nrm), 0) AS cos
  FROM icent a JOIN icent b ON a.region = b.region AND a.banner = b.banner AND a.feature = b.feature
  JOIN (SELECT region, banner, id, sqrt(sum(v * v)) AS nrm FROM icent GROUP BY ALL) na
    ON na.region = a.region AND na.banner = a.banner AND na.id = a.id
  JOIN (SELECT region, banner, id, sqrt(sum(v * v)) AS nrm FROM icent GROUP BY ALL) nb
    ON nb.region = b.region AND nb.banner = b.banner AND nb.id = b.id
  GROUP BY a.region, a.banner, a.id, b.id),
ecos AS (
  SELECT a.region, a.banner, a.id AS ea, b.id AS eb,
         sum(a.v * b.v) / nullif(any_value(na.nrm) * any_value(nb.nrm), 0) AS cos
  FROM ecent a JOIN ecent b ON a.region = b.region AND a.banner = b.banner AND a.feature = b.feature
  JOIN (SELECT region, banner, id, sqrt(sum(v * v)) AS nrm FROM ecent GROUP BY ALL) na
    ON na.region = a.region AND na.banner = a.banner AND na.id = a.id
  JOIN (SELECT region, banner, id, sqrt(sum(v * v)) AS nrm FROM ecent GROUP BY ALL) nb
    ON nb.region = b.region AND nb.banner = b.banner AND nb.id = b.id
  GROUP BY a.region, a.banner, a.id, b.id),
merged AS (SELECT DISTINCT region, banner, merge_cluster, internal_cluster, external_cluster FROM rv),
sim AS (
  SELECT m1.region, m1.banner, m1.merge_cluster AS cluster, m2.merge_cluster AS other_cluster,
         (coalesce(ic.cos, 0.0) + coalesce(ec.cos, 0.0)) / 2.0 AS similarity
  FROM merged m1 JOIN merged m2 ON m1.region = m2.region AND m1.banner = m2.banner AND m1.merge_cluster <> m2.merge_cluster
  LEFT JOIN icos ic ON ic.region = m1.region AND ic.banner = m1.banner AND ic.ia = m1.internal_cluster AND ic.ib = m2.internal_cluster
  LEFT JOIN ecos ec ON ec.region = m1.region AND ec.banner = m1.banner AND ec.ea = m1.external_cluster AND ec.eb = m2.external_cluster)
SELECT *, CAST(dense_rank() OVER (PARTITION BY region, banner, cluster ORDER BY round(similarity, 9) DESC) AS INTEGER) AS rank
FROM sim"""

PENETRATION_OUTLIERS = f"""WITH {CURVE_VIEWS},
o AS (SELECT obs.*, d.department FROM obs JOIN dept d USING (store_no, item_no)),
pts AS (
  SELECT region, banner, merged_cluster, department, need_state,
         sum(weekly_sales) / nullif(sum(sum(weekly_sales)) OVER (PARTITION BY region, banner, merged_cluster, department), 0) AS x,
         sum(facings) / nullif(sum(sum(facings)) OVER (PARTITION BY region, banner, merged_cluster, department), 0) AS y
  FROM o GROUP BY region, banner, merged_cluster, department, need_state),
sums AS (
  SELECT region, banner, merged_cluster, department,
         sum(x) FILTER (WHERE x > 0) AS sw,
         sum(x * x) FILTER (WHERE x > 0) AS su1, sum(x * x * x) FILTER (WHERE x > 0) AS suu1,
         sum(x * y) FILTER (WHERE x > 0) AS sy, sum(x * x * y) FILTER (WHERE x > 0) AS suy1,
         sum(x * ln(x)) FILTER (WHERE x > 0) AS su2, sum(x * ln(x) * ln(x)) FILTER (WHERE x > 0) AS suu2,
         sum(x * ln(x) * y) FILTER (WHERE x > 0) AS suy2
  FROM pts GROUP BY ALL),
coef AS (
  SELECT *, (sw * suy1 - su1 * sy) / nullif(sw * suu1 - su1 * su1, 0) AS b1,
            (sw * suy2 - su2 * sy) / nullif(sw * suu2 - su2 * su2, 0) AS b2
  FROM sums),
res AS (
  SELECT p.*,
         CASE WHEN p.x > 0 THEN p.y - ((c.sy - c.b1 * c.su1) / nullif(c.sw, 0) + c.b1 * p.x) END AS r_lin,
         CASE WHEN p.x > 0 THEN p.y - ((c.sy - c.b2 * c.su2) / nullif(c.sw, 0) + c.b2 * ln(p.x)) END AS r_log
  FROM pts p JOIN coef c USING (region, banner, merged_cluster, department)),
rm AS (
  SELECT *, sqrt(avg(r_lin * r_lin) OVER g) AS rmse_lin, sqrt(avg(r_log * r_log) OVER g) AS rmse_log
  FROM res WINDOW g AS (PARTITION BY region, banner, merged_cluster, department)),
pick AS (
  SELECT *, coalesce(rmse_log < rmse_lin - 1e-12, false) AS use_log FROM rm),
fin AS (
  SELECT *, CASE WHEN use_log THEN 'log' ELSE 'linear' END AS model,
         CASE WHEN use_log THEN r_log ELSE r_lin END AS residual FROM pick)
SELECT region, banner, merged_cluster, department, need_state, x, y, model, residual,
       x <= 0 OR coalesce(abs(residual) > 2.24 * stddev_pop(abs(residual)) OVER (
         PARTITION BY region, banner, merged_cluster, department) + 1e-12, false) AS outlier
FROM fin"""

PENETRATION_BOUNDS = f"""WITH {CURVE_VIEWS},
g AS (
  SELECT region, banner, merged_cluster, section_master, need_state, sum(weekly_sales) AS s
  FROM obs GROUP BY region, banner, merged_cluster, section_master, need_state)
SELECT region, banner, merged_cluster, section_master, need_state, target,
       greatest(0.0, target - 0.05) AS lower, least(1.0, target + 0.05) AS upper
FROM (SELECT *, s / nullif(sum(s) OVER (PARTITION BY region, banner, merged_cluster, section_master), 0) AS target FROM g)"""

EXTERNAL_PROFILE = f"""WITH {FEATURE_VIEWS},
members AS (
  SELECT region, banner, store, cluster FROM (
    SELECT lower(trim(region)) AS region, upper(trim(banner)) AS banner, trim(store_physical_location_no) AS store,
           external_cluster AS cluster,
           row_number() OVER (PARTITION BY trim(store_physical_location_no) ORDER BY merge_cluster) AS rn
    FROM reviewed_clusters) WHERE rn = 1),
v AS (
  SELECT s.region, s.banner, trim(p.store_physical_location_no) AS store, s.feature, s.scaled AS x, m.cluster
  FROM scaled s JOIN store_profile p USING (banner_key)
  JOIN members m ON m.region = s.region AND m.banner = s.banner AND m.store = trim(p.store_physical_location_no)),
nc AS (SELECT region, banner, cluster, count(DISTINCT store) AS n FROM v GROUP BY ALL),
nn AS (SELECT region, banner, count(DISTINCT store) AS nn FROM v GROUP BY ALL),
pc AS (SELECT region, banner, cluster, feature, sum(x) AS s1, sum(x * x) AS s2 FROM v GROUP BY region, banner, cluster, feature),
ps AS (SELECT region, banner, feature, sum(x) AS t1, sum(x * x) AS t2 FROM v GROUP BY region, banner, feature),
prof AS (
  SELECT g.region, g.banner, g.cluster AS external_cluster, g.feature,
         100.0 * (coalesce(pc.s1, 0) / g.n) / nullif(g.t1 / g.nn, 0) AS index_mean,
         100.0 * CASE WHEN g.n > 1 THEN sqrt(greatest((coalesce(pc.s2, 0) - coalesce(pc.s1, 0) ^ 2 / g.n) / (g.n - 1), 0)) END
           / nullif(CASE WHEN g.nn > 1 THEN sqrt(greatest((g.t2 - g.t1 ^ 2 / g.nn) / (g.nn - 1), 0)) END, 0) AS index_std
  FROM (SELECT ps.*, nc.cluster, nc.n, nn.nn FROM ps JOIN nc USING (region, banner) JOIN nn USING (region, banner)) g
  LEFT JOIN pc ON pc.region = g.region AND pc.banner = g.banner AND pc.cluster = g.cluster AND pc.feature = g.feature)
SELECT * FROM prof WHERE index_mean IS NOT NULL AND index_std IS NOT NULL"""

NEED_STATE_DRIVERS = f"""WITH {DEMAND_VIEWS},
sales AS (
  SELECT sl.region, sl.banner, sl.section_master, p.lvl5_name AS need_state, sum(sl.selling_retail_amt) AS sales
  FROM sl LEFT JOIN product p ON p.item_no = sl.item_no
  GROUP BY sl.region, sl.banner, sl.section_master, p.lvl5_name),
item_names AS (
  SELECT c.section_master, p.lvl5_name AS need_state, min(p.item_name) AS item_name
  FROM (SELECT DISTINCT section_master, item_no FROM clean) c JOIN product p ON p.item_no = c.item_no
  GROUP BY c.section_master, p.lvl5_name),
j AS (
  SELECT p.region, p.banner, p.internal_cluster, p.section_master, p.need_state,
         CASE WHEN round(p.index_mean, 9) > 100 THEN 'over' ELSE 'under' END AS direction,
         CASE WHEN p.index_std IS NULL OR p.index_std = 0 THEN abs(100 - p.index_mean)
              ELSE abs(100 - p.index_mean) / p.index_std END AS score,
         s.sales_rank
  FROM profile p
  LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY region, banner ORDER BY sales DESC, section_master, need_state)
                 AS sales_rank FROM sales) s
    ON s.region = p.region AND s.banner = p.banner AND s.section_master = p.section_master AND s.need_state = p.need_state
  WHERE p.level = 'need_state'),
r AS (
  SELECT *, CASE WHEN coalesce(sales_rank <= 500, false) THEN dense_rank() OVER (
              PARTITION BY region, banner, internal_cluster, direction, coalesce(sales_rank <= 500, false)
              ORDER BY round(score, 9) DESC) END AS r0
  FROM j)
SELECT r.region, r.banner, r.internal_cluster, r.section_master, r.need_state, n.item_name, r.direction, r.score,
       CAST(coalesce(r0, coalesce(max(r0) OVER (PARTITION BY r.region, r.banner, r.internal_cluster, r.direction), 0) + 1)
            AS INTEGER) AS driver_rank
FROM r LEFT JOIN item_names n ON n.section_master = r.section_master AND n.need_state = r.need_state"""

_FEATURE_DRIVER_VIEWS = f"""ep AS ({EXTERNAL_PROFILE}),
{FEATURE_VIEWS},
grp AS (
  SELECT feature,
         CASE WHEN regexp_matches(feature, '^comp_') THEN 'competition'
              WHEN regexp_matches(feature, '^(pop_total|households)_') THEN 'population'
              WHEN regexp_matches(feature, '^avg_hh_income_') THEN 'income'
              WHEN regexp_matches(feature, '^share_age_') THEN 'age'
              WHEN regexp_matches(feature, '^share_recent_movers_') THEN 'mobility'
              WHEN regexp_matches(feature, '^share_french_speaking_') THEN 'language'
              WHEN regexp_matches(feature, '^tot_') THEN 'store' ELSE 'other' END AS feature_group
  FROM (SELECT DISTINCT feature FROM features) WHERE feature LIKE '%10min' OR feature LIKE 'tot_%'),
scored AS (
  SELECT ep.*, g.feature_group,
         CASE WHEN ep.index_std IS NULL OR ep.index_std = 0 THEN abs(100 - ep.index_mean)
              ELSE abs(100 - ep.index_mean) / ep.index_std END AS score,
         CASE WHEN round(ep.index_mean, 9) > 100 THEN 'over' ELSE 'under' END AS direction
  FROM ep JOIN grp g USING (feature))"""

COMPETITOR_DRIVERS = f"""WITH {_FEATURE_DRIVER_VIEWS}
SELECT region, banner, external_cluster, feature_group, feature, direction, index_mean, index_std, score,
       CAST(dense_rank() OVER (PARTITION BY region, banner, external_cluster ORDER BY round(score, 9) DESC, feature)
            AS INTEGER) AS driver_rank
FROM scored WHERE feature LIKE 'comp_%' AND index_std > 0"""

DEMOGRAPHIC_DRIVERS = f"""WITH {_FEATURE_DRIVER_VIEWS}
SELECT region, banner, external_cluster, feature_group, feature, direction, index_mean, index_std, score,
       CAST(dense_rank() OVER (PARTITION BY region, banner, external_cluster, feature_group, direction
                               ORDER BY round(score, 9) DESC, feature) AS INTEGER) AS driver_rank
FROM scored WHERE feature NOT LIKE 'comp_%' AND index_mean <> 0 AND score > 0.5"""

PLAN_TABLE_VIEWS = f"""{CURVE_VIEWS},
replicated AS ({REPLICATE_BEST_PLAN}),
bounds AS ({UNIT_SHARE_BOUNDS}),
candidate AS ({CANDIDATE_ASSORTMENT}),
sections AS (
  SELECT d.*, g.plan_group_id, g.merged_cluster FROM (SELECT DISTINCT store_no, region, banner, section_master, department FROM dept) d
  LEFT JOIN groups g USING (store_no, section_master)),
both_sides AS (
  SELECT store_no, section_master, item_no, max(now) AS now, max(planned) AS planned FROM (
    SELECT store_no, section_master, item_no, facings AS now, NULL AS planned FROM dept
    UNION ALL
    SELECT s.store_no, s.section_master, r.item_no, NULL, r.facings FROM sections s JOIN replicated r USING (plan_group_id)) GROUP BY ALL),
items AS (
  SELECT s.region, s.banner, s.merged_cluster, b.store_no, s.department, b.section_master, p.lvl5_name AS need_state, b.item_no, w.width,
         coalesce(b.now, 0) AS current_facings,
         CASE WHEN s.plan_group_id IS NULL THEN coalesce(b.now, 0) ELSE coalesce(b.planned, 0) END AS planned_facings,
         s.plan_group_id IS NULL AS filled
  FROM both_sides b JOIN sections s USING (store_no, section_master) LEFT JOIN widths w USING (item_no) LEFT JOIN product p USING (item_no)),
item_results AS (
  SELECT i.* EXCLUDE (filled),
         coalesce(bs.beta * ln(1 + current_facings), CAST(sm.sales AS DOUBLE) / 52) AS current_sales,
         coalesce(bs.beta * ln(1 + planned_facings), CAST(sm.sales AS DOUBLE) / 52) AS planned_sales,
         coalesce(bm.beta * ln(1 + current_facings), sm.margin / 52) AS current_margin,
         coalesce(bm.beta * ln(1 + planned_facings), sm.margin / 52) AS planned_margin,
         coalesce(u.avg_units, 0.0) AS units, filled
  FROM items i JOIN keys k USING (store_no)
  LEFT JOIN sm ON sm.store_physical_location_no = k.store_physical_location_no AND sm.item_no = i.item_no
  LEFT JOIN bounds u ON (u.region, u.banner, u.merged_cluster, u.section_master, u.need_state, u.item_no)
                      = (i.region, i.banner, i.merged_cluster, i.section_master, i.need_state, i.item_no)
  LEFT JOIN betas bs ON bs.metric = 'sales' AND (bs.region, bs.banner, bs.merged_cluster, bs.section_master, bs.need_state, bs.item_no)
                      = (i.region, i.banner, i.merged_cluster, i.section_master, i.need_state, i.item_no)
  LEFT JOIN betas bm ON bm.metric = 'margin' AND (bm.region, bm.banner, bm.merged_cluster, bm.section_master, bm.need_state, bm.item_no)
                      = (i.region, i.banner, i.merged_cluster, i.section_master, i.need_state, i.item_no)),
planned_size AS (
  SELECT g.store_no, g.section_master, max(b.breaks) AS breaks
  FROM groups g JOIN (SELECT DISTINCT plan_group_id, source_plan_group_id FROM replicated) r USING (plan_group_id)
  JOIN groups o ON o.plan_group_id = r.source_plan_group_id JOIN breaks b ON b.store_no = o.store_no AND b.section_master = o.section_master
  GROUP BY ALL),
section_results AS (
  SELECT i.region, i.banner, i.merged_cluster, i.store_no, i.department, i.section_master, any_value(b.breaks) AS current_breaks,
         coalesce(any_value(z.breaks), any_value(b.breaks)) AS planned_breaks,
         count(*) FILTER (WHERE current_facings > 0) AS current_items, count(*) FILTER (WHERE planned_facings > 0) AS planned_items,
         sum(current_facings) AS current_facings, sum(planned_facings) AS planned_facings,
         sum(current_facings * width) AS current_space, sum(planned_facings * width) AS planned_space,
         sum(current_sales) AS current_sales, sum(planned_sales) AS planned_sales,
         sum(current_margin) AS current_margin, sum(planned_margin) AS planned_margin,
         count(*) FILTER (WHERE planned_facings <> current_facings) / count(*) AS changed_share,
         avg(planned_facings - current_facings) AS mean_change, filled
  FROM item_results i JOIN breaks b USING (store_no, section_master) LEFT JOIN planned_size z USING (store_no, section_master)
  GROUP BY i.region, i.banner, i.merged_cluster, i.store_no, i.department, i.section_master, filled)
"""

PLAN_ITEM_RESULTS = f"WITH {PLAN_TABLE_VIEWS} SELECT * FROM item_results"

PLAN_SECTION_RESULTS = f"WITH {PLAN_TABLE_VIEWS} SELECT * FROM section_results"

QA_UPLIFT = f"""WITH {PLAN_TABLE_VIEWS},
v AS (
  SELECT store_no, section_master, metric, current_value, planned_value,
         CASE WHEN abs(planned_value - current_value) < 0.000001 THEN 0.0 ELSE planned_value - current_value END AS value_change,
         planned_facings - current_facings AS facings_change, current_facings
  FROM (SELECT *, CASE WHEN section_master IN ('Coffee', 'Tea') THEN 'margin' ELSE 'sales' END AS metric,
               coalesce(CASE WHEN metric = 'margin' THEN current_margin ELSE current_sales END, 0) AS current_value,
               coalesce(CASE WHEN metric = 'margin' THEN planned_margin ELSE planned_sales END, 0) AS planned_value
        FROM section_results WHERE NOT filled))
SELECT store_no, section_master, metric, current_value, planned_value, value_change,
       CASE WHEN current_value <> 0 THEN value_change / current_value END AS value_change_share, value_change < 0 AS value_fell,
       facings_change, CASE WHEN current_facings <> 0 THEN facings_change / current_facings END AS facings_change_share,
       facings_change < 0 AS facings_fell
FROM v"""

QA_NEED_STATE_COVERAGE = f"""WITH {PLAN_TABLE_VIEWS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY store_no, section_master, need_state ORDER BY round(planned_sales, 6) DESC NULLS LAST, item_no) AS rn
  FROM item_results WHERE NOT filled AND need_state IS NOT NULL),
states AS (
  SELECT store_no, section_master, need_state, sum(current_facings) AS current_facings, sum(planned_facings) AS planned_facings,
         sum(planned_facings) > 0 AS covered, max(item_no) FILTER (WHERE rn = 1) AS top_item FROM ranked GROUP BY ALL)
SELECT s.*, p.item_name AS top_item_name FROM states s LEFT JOIN product p ON p.item_no = s.top_item"""

QA_SPACE_FIT = f"""WITH {PLAN_TABLE_VIEWS}
SELECT r.region, r.banner, r.store_no, r.section_master, s.theoretical_space, r.planned_space,
       r.planned_space - s.theoretical_space AS excess, r.planned_space / s.theoretical_space - 1 AS excess_share,
       (r.planned_space - s.theoretical_space) / s.theoretical_space <= 0.15 AS fits, r.planned_breaks - r.current_breaks AS break_change,
       abs(r.planned_breaks - r.current_breaks) <= 2 AS break_limit_kept
FROM section_results r JOIN shelves s USING (store_no, section_master) WHERE NOT r.filled"""

ALLOCATION_INPUTS = f"""WITH {PLAN_TABLE_VIEWS},
frozen AS ({FROZEN_ITEMS}), caps AS ({FACING_CAPS}), held AS ({RESERVED_SPACE}), budget AS ({SECTION_BUDGETS}),
rows AS (
  SELECT c.store_no, s.department, c.section_master, p.lvl5_name AS need_state, c.item_no, w.width, c.current_facings, f.frozen,
         CASE WHEN f.frozen THEN [c.current_facings] ELSE CAST(range(0, least(k.cap, 12) + 1) AS INTEGER[]) END AS option_facings, b.beta,
         CASE WHEN NOT f.frozen THEN u.lower END AS lower_share, CASE WHEN NOT f.frozen THEN u.upper END AS upper_share,
         h.space_per_break_new AS space_per_break, r.reserve, g.breaks, g.min_breaks, g.max_breaks
  FROM candidate c JOIN sections s USING (store_no, section_master) JOIN product p USING (item_no)
  JOIN widths w ON w.item_no = c.item_no AND w.width IS NOT NULL
  JOIN (SELECT i.item_no, coalesce(z.frozen, false) AS frozen FROM product i LEFT JOIN frozen z USING (item_no)) f ON f.item_no = c.item_no
  JOIN caps k ON (k.region, k.banner, k.section_master) = (s.region, s.banner, s.section_master)
  JOIN betas b ON b.metric = 'sales' AND (b.region, b.banner, b.merged_cluster, b.section_master, b.need_state, b.item_no)
                = (s.region, s.banner, c.merged_cluster, c.section_master, p.lvl5_name, c.item_no)
  LEFT JOIN bounds u ON (u.region, u.banner, u.merged_cluster, u.section_master, u.need_state, u.item_no)
                = (s.region, s.banner, c.merged_cluster, c.section_master, p.lvl5_name, c.item_no)
  JOIN shelves h ON h.store_no = c.store_no AND h.section_master = c.section_master
  JOIN held r ON r.store_no = c.store_no AND r.section_master = c.section_master
  JOIN budget g ON g.store_no = c.store_no AND g.section_master = c.section_master
  WHERE NOT (f.frozen AND c.new))
SELECT r.store_no, r.department, section_master, need_state, item_no, width, current_facings, frozen, option_facings,
       list_transform(option_facings, lambda x: greatest(0.0, beta * ln(1 + x))) AS option_values, lower_share, upper_share,
       space_per_break, reserve, breaks, min_breaks, max_breaks, d.dept_budget
FROM rows r JOIN (SELECT store_no, department, sum(breaks) AS dept_budget
                  FROM (SELECT DISTINCT store_no, department, section_master, breaks FROM rows) GROUP BY ALL) d USING (store_no, department)"""

ASSORTMENT_GAPS = f"""WITH {PLAN_TABLE_VIEWS},
stocked AS (SELECT c.*, s.merged_cluster, p.lvl5_name AS need_state FROM clean c JOIN store_cluster s USING (store_no) LEFT JOIN product p USING (item_no)),
gaps AS (
  SELECT c.store_no, c.merged_cluster, c.section_master, p.lvl5_name AS need_state, c.item_no,
         (SELECT count(DISTINCT x.store_no) FILTER (WHERE x.item_no = c.item_no) / count(DISTINCT x.store_no) FROM stocked x
          WHERE (x.region, x.banner, x.merged_cluster, x.section_master) = (s.region, s.banner, c.merged_cluster, c.section_master)) AS stocking_share,
         b.beta * ln(2) AS expected_sales,
         NOT EXISTS (SELECT 1 FROM stocked x WHERE x.store_no = c.store_no AND x.section_master = c.section_master
                     AND x.need_state = p.lvl5_name) AS need_state_missing
  FROM candidate c JOIN (SELECT DISTINCT store_no, region, banner FROM clean) s USING (store_no) JOIN product p USING (item_no)
  JOIN betas b ON b.metric = 'sales' AND (b.region, b.banner, b.merged_cluster, b.section_master, b.need_state, b.item_no)
                = (s.region, s.banner, c.merged_cluster, c.section_master, p.lvl5_name, c.item_no)
  WHERE c.new)
SELECT *, row_number() OVER (PARTITION BY store_no, section_master ORDER BY round(expected_sales, 6) DESC, item_no) AS gap_rank FROM gaps"""

PLAN_CUSTOMER_IMPACT = f"""WITH {PLAN_TABLE_VIEWS},
card AS (
  SELECT DISTINCT substr(customer_card_sk, 2) AS card_key, customer_card_id FROM (
    SELECT *, max(drop_modified_date) OVER (PARTITION BY customer_card_sk) AS latest FROM card_history)
  WHERE drop_modified_date = latest AND customer_card_id <> '-2'),
stocked AS (SELECT *, planned_facings = 0 AS dropped FROM item_results WHERE NOT filled AND current_facings > 0),
bought AS (
  SELECT DISTINCT s.store_no, s.section_master, s.item_no, s.need_state, s.dropped, card.customer_card_id
  FROM stocked s JOIN lines l ON l.store_no = s.store_no AND l.item_no = s.item_no AND l.customer_sk <> 1
  JOIN card ON card.card_key = l.customer_card_sk),
judged AS (
  SELECT *, dropped AND NOT EXISTS (
      SELECT 1 FROM bought k WHERE k.store_no = b.store_no AND k.section_master = b.section_master AND k.customer_card_id = b.customer_card_id
        AND k.need_state = b.need_state AND NOT k.dropped) AS alone
  FROM bought b)
SELECT s.store_no, s.section_master, s.dropped_items, coalesce(j.customers, 0) AS customers, coalesce(j.affected, 0) AS affected,
       coalesce(j.stranded, 0) AS stranded, j.affected / j.customers AS affected_share
FROM (SELECT store_no, section_master, count(*) FILTER (WHERE dropped) AS dropped_items FROM stocked GROUP BY ALL) s
LEFT JOIN (SELECT store_no, section_master, count(DISTINCT customer_card_id) AS customers,
                  count(DISTINCT customer_card_id) FILTER (WHERE dropped) AS affected,
                  count(DISTINCT customer_card_id) FILTER (WHERE alone) AS stranded FROM judged GROUP BY ALL) j USING (store_no, section_master)"""
