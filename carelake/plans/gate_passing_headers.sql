-- Claim headers over gate-passing lines, stated independently in DuckDB SQL (a WITH chain ending in
-- `headers`); the queries below add their final SELECT.
-- Views: carrier_lines, inpatient_lines, outpatient_lines (raw text tables).
WITH
carrier_norm AS (
    SELECT DISTINCT CASE WHEN upper(trim(COLUMNS(*), ' ')) IN ('', 'NULL', 'NA', 'N/A', 'NONE') THEN NULL
                         ELSE trim(COLUMNS(*), ' ') END
    FROM carrier_lines
),
inpatient_norm AS (
    SELECT DISTINCT CASE WHEN upper(trim(COLUMNS(*), ' ')) IN ('', 'NULL', 'NA', 'N/A', 'NONE') THEN NULL
                         ELSE trim(COLUMNS(*), ' ') END
    FROM inpatient_lines
),
outpatient_norm AS (
    SELECT DISTINCT CASE WHEN upper(trim(COLUMNS(*), ' ')) IN ('', 'NULL', 'NA', 'N/A', 'NONE') THEN NULL
                         ELSE trim(COLUMNS(*), ' ') END
    FROM outpatient_lines
),
raw_lines AS (
    SELECT 'CARRIER' AS claim_type, BENE_ID, CLM_ID, CLM_FROM_DT, CLM_THRU_DT, LINE_NUM AS line_text,
           CLM_PMT_AMT AS pay_t, NCH_CARR_CLM_SBMTD_CHRG_AMT AS charge_t, LINE_SBMTD_CHRG_AMT AS line_charge_t,
           LINE_ALOWD_CHRG_AMT AS allowed_t, LINE_NCH_PMT_AMT AS line_pay_t,
           coalesce(ORG_NPI_NUM, PRF_PHYSN_NPI) AS provider_id,
           CASE WHEN coalesce(ORG_NPI_NUM, PRF_PHYSN_NPI) IS NOT NULL THEN 'NPI' ELSE 'UNKNOWN' END AS provider_type,
           HCPCS_CD AS procedure_code, coalesce(PRNCPAL_DGNS_CD, ICD_DGNS_CD1, LINE_ICD_DGNS_CD) AS diagnosis_code
    FROM carrier_norm
    UNION ALL
    SELECT 'INPATIENT', BENE_ID, CLM_ID, CLM_FROM_DT, CLM_THRU_DT, CLM_LINE_NUM, CLM_PMT_AMT, CLM_TOT_CHRG_AMT,
           REV_CNTR_TOT_CHRG_AMT, NULL, NULL, coalesce(PRVDR_NUM, ORG_NPI_NUM, AT_PHYSN_NPI),
           CASE WHEN PRVDR_NUM IS NOT NULL THEN 'PRVDR_NUM' WHEN coalesce(ORG_NPI_NUM, AT_PHYSN_NPI) IS NOT NULL
                THEN 'NPI' ELSE 'UNKNOWN' END,
           coalesce(HCPCS_CD, ICD_PRCDR_CD1), coalesce(PRNCPAL_DGNS_CD, ICD_DGNS_CD1)
    FROM inpatient_norm
    UNION ALL
    SELECT 'OUTPATIENT', BENE_ID, CLM_ID, CLM_FROM_DT, CLM_THRU_DT, CLM_LINE_NUM, CLM_PMT_AMT, CLM_TOT_CHRG_AMT,
           REV_CNTR_TOT_CHRG_AMT, NULL, REV_CNTR_PMT_AMT_AMT, coalesce(PRVDR_NUM, ORG_NPI_NUM, AT_PHYSN_NPI),
           CASE WHEN PRVDR_NUM IS NOT NULL THEN 'PRVDR_NUM' WHEN coalesce(ORG_NPI_NUM, AT_PHYSN_NPI) IS NOT NULL
                THEN 'NPI' ELSE 'UNKNOWN' END,
           coalesce(HCPCS_CD, ICD_PRCDR_CD1), coalesce(PRNCPAL_DGNS_CD, ICD_DGNS_CD1, LINE_ICD_DGNS_CD)
    FROM outpatient_norm
),
typed AS (
    SELECT claim_type,
           CASE WHEN CLM_ID IS NULL THEN claim_type ELSE claim_type || '-' || CLM_ID END AS claim_key,
           BENE_ID, CLM_ID,
           CASE WHEN regexp_full_match(line_text, '[+-]?[0-9]+') THEN try_cast(line_text AS INTEGER) END AS line_number,
           CASE WHEN regexp_full_match(CLM_FROM_DT, '[0-9]{2}-[A-Za-z]{3}-[0-9]{4}')
                THEN CAST(try_strptime(substr(CLM_FROM_DT, 1, 3) || upper(substr(CLM_FROM_DT, 4, 1))
                                       || lower(substr(CLM_FROM_DT, 5, 2)) || substr(CLM_FROM_DT, 7), '%d-%b-%Y') AS DATE)
                WHEN regexp_full_match(CLM_FROM_DT, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(CLM_FROM_DT AS DATE)
           END AS from_date,
           CASE WHEN regexp_full_match(CLM_THRU_DT, '[0-9]{2}-[A-Za-z]{3}-[0-9]{4}')
                THEN CAST(try_strptime(substr(CLM_THRU_DT, 1, 3) || upper(substr(CLM_THRU_DT, 4, 1))
                                       || lower(substr(CLM_THRU_DT, 5, 2)) || substr(CLM_THRU_DT, 7), '%d-%b-%Y') AS DATE)
                WHEN regexp_full_match(CLM_THRU_DT, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(CLM_THRU_DT AS DATE)
           END AS thru_date,
           pay_t, charge_t, line_charge_t, allowed_t, line_pay_t, provider_id, provider_type,
           CASE WHEN provider_id IS NULL THEN 'UNKNOWN' ELSE provider_type || ':' || provider_id END AS provider_key,
           procedure_code, diagnosis_code
    FROM raw_lines
),
money AS (
    SELECT *,
           CASE WHEN regexp_full_match(pay_t, '[+-]?[0-9]+([.][0-9]{1,2})?') THEN try_cast(pay_t AS DECIMAL(18, 2)) END AS pay,
           CASE WHEN regexp_full_match(charge_t, '[+-]?[0-9]+([.][0-9]{1,2})?') THEN try_cast(charge_t AS DECIMAL(18, 2)) END AS charge,
           CASE WHEN regexp_full_match(line_charge_t, '[+-]?[0-9]+([.][0-9]{1,2})?') THEN try_cast(line_charge_t AS DECIMAL(18, 2)) END AS line_charge,
           CASE WHEN regexp_full_match(allowed_t, '[+-]?[0-9]+([.][0-9]{1,2})?') THEN try_cast(allowed_t AS DECIMAL(18, 2)) END AS allowed,
           CASE WHEN regexp_full_match(line_pay_t, '[+-]?[0-9]+([.][0-9]{1,2})?') THEN try_cast(line_pay_t AS DECIMAL(18, 2)) END AS line_pay
    FROM typed
),
flagged AS (
    SELECT *,
           (BENE_ID IS NULL OR CLM_ID IS NULL OR line_number IS NULL OR line_number <= 0 OR from_date IS NULL
            OR thru_date IS NULL OR from_date > thru_date OR pay IS NULL
            OR (charge_t IS NOT NULL AND charge IS NULL) OR (line_charge_t IS NOT NULL AND line_charge IS NULL)
            OR (allowed_t IS NOT NULL AND allowed IS NULL) OR (line_pay_t IS NOT NULL AND line_pay IS NULL)) AS has_error
    FROM money
),
line_keys AS (
    SELECT claim_key, line_number FROM flagged GROUP BY claim_key, line_number HAVING count(*) > 1
),
conflicts AS (
    SELECT claim_key FROM flagged GROUP BY claim_key
    HAVING count(DISTINCT BENE_ID) > 1 OR count(DISTINCT from_date) > 1 OR count(DISTINCT thru_date) > 1
        OR count(DISTINCT pay) > 1 OR count(DISTINCT charge) > 1
),
passing AS (
    SELECT f.* FROM flagged f
    WHERE NOT f.has_error
      AND NOT EXISTS (SELECT 1 FROM line_keys k WHERE k.claim_key = f.claim_key AND k.line_number = f.line_number)
      AND NOT EXISTS (SELECT 1 FROM conflicts c WHERE c.claim_key = f.claim_key)
),
headers AS (
    SELECT claim_type, claim_key, min(from_date) AS from_date, max(pay) AS payment, count(*) AS line_count
    FROM passing
    GROUP BY claim_type, claim_key
)
