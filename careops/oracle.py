"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state exactly.

Each statement reads the raw tables as views under their own names
(``patient_feed``, ``plan_dim`` ...). The warehouse is restated here the
plain way -- global ``row_number`` windows in file order, per-patient
windows for bill matching -- so agreement with the Spark jobs, which use
bucketed keys and map-side aggregation instead, checks both.
"""

from __future__ import annotations

from careops import DEFAULT_AS_OF
from careops.functions.rules import (
    ACUITY_DEFAULT,
    ACUITY_RULES,
    CHANNEL_DEFAULT,
    CHANNEL_RULES,
    CITIES,
    DOSAGES,
    DRUG_POOL_DEFAULT,
    DRUG_POOL_RULES,
    FIRST_NAMES,
    FREQUENCIES,
    LAB_PANEL_DEFAULT,
    LAB_PANEL_RULES,
    LAST_NAMES,
    PROCEDURE_FAMILY_DEFAULT,
    PROCEDURE_FAMILY_RULES,
    SEXES,
    VISIT_TYPE_DEFAULT,
    VISIT_TYPE_RULES,
)

AS_OF = f"DATE '{DEFAULT_AS_OF}'"
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def h(key: str, m) -> str:
    return f"((('0x' || substr(sha256({key}), 1, 8))::BIGINT) % ({m}))"


def s(x: str) -> str:
    return f"CAST({x} AS VARCHAR)"


def pick(values, idx: str) -> str:
    return "([" + ", ".join(_q(v) for v in values) + f"])[({idx}) + 1]"


def rules(text: str, table, default) -> str:
    low = f"lower({text})"
    parts = []
    for words, value in table:
        cond = " OR ".join(f"contains({low}, {_q(w)})" for w in words)
        val = "[" + ", ".join(str(v) for v in value) + "]" if isinstance(value, tuple) else _q(value)
        parts.append(f"WHEN {cond} THEN {val}")
    dflt = "[" + ", ".join(str(v) for v in default) + "]" if isinstance(default, tuple) else _q(default)
    return "CASE " + " ".join(parts) + f" ELSE {dflt} END"


def hdate(prefix: str, y0: int, y1: int) -> str:
    return (
        f"make_date(CAST({y0} + {h(prefix + ' || ' + _q(':year'), y1 - y0 + 1)} AS BIGINT), "
        f"CAST(1 + {h(prefix + ' || ' + _q(':month'), 12)} AS BIGINT), "
        f"CAST(1 + {h(prefix + ' || ' + _q(':day'), 28)} AS BIGINT))"
    )


def facility_rule(spec: str, did: str) -> str:
    low = f"lower({spec})"

    def has(*ws):
        return " OR ".join(f"contains({low}, {_q(w)})" for w in ws)

    return (
        f"CASE WHEN {has('onc')} THEN 3 WHEN {has('pedi', 'gyne', 'obst')} THEN 2 "
        f"WHEN {has('ophthalm', 'dermat', 'allerg')} THEN 4 WHEN {has('infectious', 'radiology')} THEN 6 "
        f"WHEN {has('emergency', 'surgery')} THEN (CASE WHEN {did} % 2 = 0 THEN 1 ELSE 5 END) "
        f"WHEN {did} % 3 = 0 THEN 5 ELSE 1 END"
    )


def _first_rows(table: str, key: str) -> str:
    return (
        f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY src_ord) AS rn "
        f"FROM {table}) WHERE rn = 1)"
    )


def VT(c: str) -> str:
    return rules(c, VISIT_TYPE_RULES, VISIT_TYPE_DEFAULT)


def CH(c: str) -> str:
    return rules(c, CHANNEL_RULES, CHANNEL_DEFAULT)


def FAM(c: str) -> str:
    return rules(c, PROCEDURE_FAMILY_RULES, PROCEDURE_FAMILY_DEFAULT)


def ACU(c: str) -> str:
    return rules(c, ACUITY_RULES, ACUITY_DEFAULT)


WAREHOUSE_CTES = f"""
pf_first AS {_first_rows('patient_feed', 'patient_id')},
pat_missing AS (
  SELECT DISTINCT id FROM (SELECT patient_id AS id FROM appointment_feed UNION ALL SELECT patient_id FROM billing_feed)
  WHERE id IS NOT NULL AND id NOT IN (SELECT patient_id FROM patient_feed WHERE patient_id IS NOT NULL)
),
patients_base AS (
  SELECT patient_id AS PatientID, coalesce({strip('first_name')}, '') AS FirstName,
         coalesce({strip('last_name')}, '') AS LastName, coalesce({strip('email')}, '') AS Email,
         true AS is_feed, src_ord AS first_ord
  FROM pf_first
  UNION ALL
  SELECT id, {pick(FIRST_NAMES, h("'first:' || " + s('id'), 8))}, {pick(LAST_NAMES, h("'last:' || " + s('id'), 8))},
         lower({pick(FIRST_NAMES, h("'first:' || " + s('id'), 8))} || '.' || {pick(LAST_NAMES, h("'last:' || " + s('id'), 8))}
               || {s('id')} || '@demo.local'),
         false, NULL
  FROM pat_missing
),
patients_all AS (
  SELECT PatientID, FirstName, LastName, Email,
         {hdate("'dob:' || " + s('PatientID'), 1946, 2008)} AS DateOfBirth,
         {pick(SEXES, h("'sex:' || " + s('PatientID'), 3))} AS Sex,
         {pick(CITIES, h("'city:' || " + s('PatientID'), 8))} AS City,
         'CA' AS StateCode, is_feed, first_ord
  FROM patients_base
),
Patients AS (SELECT PatientID, FirstName, LastName, Email, DateOfBirth, Sex, City, StateCode FROM patients_all),
plan_pos AS (SELECT plan_id, row_number() OVER (ORDER BY plan_id) - 1 AS pos FROM plan_dim),
PatientCoverage AS (
  SELECT row_number() OVER (ORDER BY CASE WHEN is_feed THEN 0 ELSE 1 END,
                                     CASE WHEN is_feed THEN first_ord ELSE PatientID END) AS CoverageID,
         p.PatientID, pp.plan_id AS InsuranceID, printf('MBR-%06d', p.PatientID) AS MemberNumber,
         'GRP-' || {s('1000 + ' + h("'group:' || " + s('p.PatientID'), 8000))} AS GroupNumber,
         {hdate("'coverage:' || " + s('p.PatientID'), 2018, 2024)} AS EffectiveDate,
         CASE WHEN NOT is_feed THEN 'Active'
              WHEN {h("'coverage-status:' || " + s('p.PatientID'), 10)} = 0 THEN 'Pending Verification'
              ELSE 'Active' END AS CoverageStatus,
         true AS IsPrimary
  FROM patients_all p JOIN plan_pos pp ON pp.pos = {h("'insurance:' || " + s('p.PatientID'), '(SELECT count(*) FROM plan_dim)')}
),
df_first AS {_first_rows('doctor_feed', 'doctor_id')},
spec_vocab AS (
  SELECT sp, row_number() OVER (ORDER BY sp) - 1 AS pos
  FROM (SELECT DISTINCT coalesce({strip('specialization')}, '') AS sp FROM doctor_feed)
),
doc_missing AS (
  SELECT DISTINCT doctor_id AS id FROM appointment_feed
  WHERE doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT doctor_id FROM doctor_feed WHERE doctor_id IS NOT NULL)
),
doctors_base AS (
  SELECT doctor_id AS DoctorID, coalesce({strip('doctor_name')}, '') AS DoctorName,
         coalesce({strip('specialization')}, '') AS Specialization
  FROM df_first
  UNION ALL
  SELECT id, {pick(FIRST_NAMES, h("'first:' || " + s('id'), 8))} || ' ' || {pick(LAST_NAMES, h("'last:' || " + s('id'), 8))},
         (SELECT sp FROM spec_vocab WHERE pos = {h("'specialty:' || " + s('id'), '(SELECT count(*) FROM spec_vocab)')})
  FROM doc_missing
),
Doctors AS (
  SELECT DoctorID, DoctorName, Specialization, printf('(415) 55%d-%04d', DoctorID % 10, DoctorID) AS DoctorContact,
         CAST({facility_rule('Specialization', 'DoctorID')} AS BIGINT) AS FacilityID
  FROM doctors_base
),
af_first AS {_first_rows('appointment_feed', 'appointment_id')},
feed_visits AS (
  SELECT a.appointment_id AS AppointmentID, a.visit_date AS AppointmentDate,
         CASE WHEN strpos(a.visit_time, 'T') > 0 THEN substr(a.visit_time, strpos(a.visit_time, 'T') + 1, 5)
              ELSE substr(a.visit_time, 1, 5) END AS AppointmentTime,
         a.patient_id AS PatientID, a.doctor_id AS DoctorID, d.FacilityID, {VT('d.Specialization')} AS VisitType,
         CASE WHEN a.visit_date >= {AS_OF} THEN 'Scheduled'
              WHEN {h("'appt-status:' || " + s('a.appointment_id'), 100)} <= 7 THEN 'Cancelled'
              WHEN {h("'appt-status:' || " + s('a.appointment_id'), 100)} <= 14 THEN 'No Show'
              ELSE 'Completed' END AS AppointmentStatus,
         {CH('d.Specialization')} AS EncounterChannel, 0 AS part, a.src_ord AS ins_ord, d.Specialization
  FROM af_first a JOIN Doctors d ON d.DoctorID = a.doctor_id
),
max_feed AS (SELECT max(appointment_id) AS m FROM appointment_feed),
pat_rank AS (SELECT PatientID, row_number() OVER (ORDER BY PatientID) - 1 AS pos FROM Patients),
doc_rank AS (SELECT DoctorID, row_number() OVER (ORDER BY DoctorID) - 1 AS pos FROM Doctors),
slots AS (
  SELECT (SELECT m FROM max_feed) + o AS AppointmentID, CAST({AS_OF} + CAST(o AS INTEGER) AS DATE) AS AppointmentDate,
         printf('%02d:%s', 8 + o % 9, CASE WHEN o % 2 = 1 THEN '30' ELSE '00' END) AS AppointmentTime,
         pr.PatientID, d.DoctorID, d.FacilityID, {VT('d.Specialization')} AS VisitType,
         CASE WHEN o < 4 THEN 'Confirmed' ELSE 'Scheduled' END AS AppointmentStatus,
         'Outpatient' AS EncounterChannel, 1 AS part, o AS ins_ord, d.Specialization
  FROM (SELECT range AS o FROM range(1, 25)) r
  JOIN pat_rank pr ON pr.pos = (29 * o) % (SELECT count(*) FROM Patients)
  JOIN doc_rank dr ON dr.pos = (31 * o) % (SELECT count(*) FROM Doctors)
  JOIN Doctors d ON d.DoctorID = dr.DoctorID
),
fv_slots AS (SELECT * FROM feed_visits UNION ALL SELECT * FROM slots),
viable AS (SELECT * FROM fv_slots WHERE AppointmentStatus NOT IN ('Cancelled', 'No Show')),
bf_first AS {_first_rows('billing_feed', 'patient_id')},
bf_need AS (
  SELECT patient_id, {strip('invoice_id')} AS inv, src_ord FROM bf_first
  WHERE patient_id NOT IN (SELECT PatientID FROM viable)
),
backfills AS (
  SELECT (SELECT m FROM max_feed) + 24 + row_number() OVER (ORDER BY n.src_ord) AS AppointmentID,
         CAST({AS_OF} - CAST(90 + {h("'retro:' || n.inv", 680)} AS INTEGER) AS DATE) AS AppointmentDate,
         printf('%02d:%s', 9 + {h("'time:' || n.inv", 8)}, CASE WHEN {h('n.inv', 2)} = 1 THEN '30' ELSE '00' END) AS AppointmentTime,
         n.patient_id AS PatientID, d.DoctorID, d.FacilityID, {VT('d.Specialization')} AS VisitType,
         'Completed' AS AppointmentStatus, 'Outpatient' AS EncounterChannel
  FROM bf_need n
  JOIN doc_rank dr ON dr.pos = {h("'doctor:' || " + s('n.patient_id'), '(SELECT count(*) FROM Doctors)')}
  JOIN Doctors d ON d.DoctorID = dr.DoctorID
),
Appointments AS (
  SELECT AppointmentID, AppointmentDate, AppointmentTime, PatientID, DoctorID, FacilityID, VisitType,
         AppointmentStatus, EncounterChannel FROM fv_slots
  UNION ALL SELECT * FROM backfills
),
viable_pos AS (
  SELECT PatientID, AppointmentID,
         row_number() OVER (PARTITION BY PatientID ORDER BY AppointmentDate, AppointmentTime, part, ins_ord) - 1 AS pos,
         count(*) OVER (PARTITION BY PatientID) AS n
  FROM viable
),
viable_n AS (SELECT DISTINCT PatientID, n FROM viable_pos),
matching AS (
  SELECT b.src_ord, {strip('b.invoice_id')} AS InvoiceID, b.patient_id, b.items, b.amount,
         coalesce(vp.AppointmentID, bf.AppointmentID) AS AppointmentID
  FROM billing_feed b
  LEFT JOIN viable_n vn ON vn.PatientID = b.patient_id
  LEFT JOIN viable_pos vp ON vp.PatientID = b.patient_id AND vp.pos = {h("'invoice:' || " + strip('b.invoice_id'), 'vn.n')}
  LEFT JOIN backfills bf ON bf.PatientID = b.patient_id
),
feed_procs AS (
  SELECT row_number() OVER (ORDER BY src_ord) AS ProcedureRecordID, procedure_id AS SourceProcedureID,
         coalesce({strip('procedure_name')}, '') AS ProcedureName, appointment_id AS AppointmentID
  FROM procedure_feed WHERE appointment_id IN (SELECT AppointmentID FROM fv_slots)
),
bill_first_visit AS {_first_rows('matching', 'AppointmentID')},
back_procs AS (
  SELECT (SELECT count(*) FROM feed_procs) + row_number() OVER (ORDER BY src_ord) AS ProcedureRecordID,
         CAST(NULL AS BIGINT) AS SourceProcedureID, coalesce({strip('items')}, '') AS ProcedureName, AppointmentID
  FROM bill_first_visit WHERE AppointmentID NOT IN (SELECT AppointmentID FROM feed_procs)
),
MedicalProcedures AS (
  SELECT *, {FAM('ProcedureName')} AS ProcedureFamily, {ACU('ProcedureName')} AS AcuityLevel
  FROM (SELECT * FROM feed_procs UNION ALL SELECT * FROM back_procs)
),
rx_visits AS (
  SELECT *, {rules('Specialization', DRUG_POOL_RULES, DRUG_POOL_DEFAULT)} AS pool,
         7 + {h("'duration:' || " + s('AppointmentID'), 24)} AS dur
  FROM fv_slots
  WHERE AppointmentStatus IN ('Completed', 'Confirmed', 'Scheduled') AND {h("'rx:' || " + s('AppointmentID'), 100)} <= 62
),
Prescriptions AS (
  SELECT row_number() OVER (ORDER BY part, ins_ord) AS PrescriptionID, AppointmentID, PatientID, DoctorID,
         CAST(pool[{h("'med:' || " + s('AppointmentID'), 'len(pool)')} + 1] AS BIGINT) AS MedicationID,
         {pick(DOSAGES, h("'dosage:' || " + s('AppointmentID'), 4))} AS Dosage,
         {pick(FREQUENCIES, h("'freq:' || " + s('AppointmentID'), 4))} AS Frequency,
         CAST(dur AS BIGINT) AS DurationDays, AppointmentDate AS StartDate,
         CAST(AppointmentDate + CAST(dur AS INTEGER) AS DATE) AS EndDate,
         CASE WHEN AppointmentDate >= {AS_OF} THEN 'Planned'
              WHEN CAST(AppointmentDate + CAST(dur AS INTEGER) AS DATE) >= {AS_OF} THEN 'Active'
              ELSE 'Completed' END AS PrescriptionStatus
  FROM rx_visits
),
lab_visits AS (
  SELECT fv.*, {rules('Specialization', LAB_PANEL_RULES, LAB_PANEL_DEFAULT)} AS panel,
         {h("'lab-template:' || " + s('AppointmentID'), 2)} AS position,
         CASE WHEN {h("'lab-flag:' || " + s('AppointmentID'), 100)} <= 7 THEN 'Critical'
              WHEN {h("'lab-flag:' || " + s('AppointmentID'), 100)} <= 27 THEN 'Attention'
              ELSE 'Normal' END AS flag
  FROM feed_visits fv
  WHERE AppointmentStatus = 'Completed' AND AppointmentDate <= {AS_OF}
    AND {h("'lab:' || " + s('AppointmentID'), 100)} <= 58
),
lab_calc AS (
  SELECT v.*, t.test_name, t.category, t.unit, t.low, t.high,
         CAST({h("'value:' || " + s('v.AppointmentID') + " || ':' || t.test_name", 1000)} AS DOUBLE) / CAST(1000 AS DOUBLE) AS u,
         CASE WHEN t.high = t.low THEN greatest(t.high, CAST(1 AS DOUBLE)) ELSE t.high - t.low END AS span,
         {h("'direction:' || " + s('v.AppointmentID') + " || ':' || t.test_name", 2)} AS dir
  FROM lab_visits v JOIN lab_test_dim t ON t.panel = v.panel AND t.position = v.position
),
LabResults AS (
  SELECT row_number() OVER (ORDER BY ins_ord) AS LabResultID, AppointmentID, PatientID, FacilityID,
         test_name AS TestName, category AS Category,
         CAST(printf('%.2f', CASE
           WHEN flag = 'Normal' THEN low + span * (CAST(0.2 AS DOUBLE) + u * CAST(0.6 AS DOUBLE))
           WHEN flag = 'Attention' AND dir = 0 THEN low - span * (CAST(0.1 AS DOUBLE) + u * CAST(0.25 AS DOUBLE))
           WHEN flag = 'Attention' THEN high + span * (CAST(0.1 AS DOUBLE) + u * CAST(0.35 AS DOUBLE))
           ELSE high + span * (CAST(0.45 AS DOUBLE) + u * CAST(0.6 AS DOUBLE)) END) AS DOUBLE) + CAST(0 AS DOUBLE) AS ResultValue,
         unit AS Unit, CAST(low AS VARCHAR) || '-' || CAST(high AS VARCHAR) || ' ' || unit AS ReferenceRange,
         flag AS ResultFlag, CAST(strptime(CAST(AppointmentDate AS VARCHAR) || ' ' || AppointmentTime, '%Y-%m-%d %H:%M') AS TIMESTAMP) AS CollectedAt,
         'Final' AS ResultStatus
  FROM lab_calc
),
inv_calc AS (
  SELECT m.src_ord, m.InvoiceID, m.AppointmentID, m.patient_id AS PatientID, c.InsuranceID, a.FacilityID,
         CASE WHEN a.AppointmentDate >= {AS_OF} THEN 'Pre-bill review'
              WHEN {h("'status:' || m.InvoiceID", 100)} <= 61 THEN 'Settled'
              WHEN {h("'status:' || m.InvoiceID", 100)} <= 77 THEN 'Pending payer'
              WHEN {h("'status:' || m.InvoiceID", 100)} <= 89 THEN 'Patient balance'
              ELSE 'Under review' END AS BillingStatus,
         m.amount AS TotalCharge,
         CAST(round_even(CAST(m.amount AS DOUBLE) * p.coverage_rate, 0) AS BIGINT) AS InsuranceCovered,
         CAST(a.AppointmentDate + 2 AS DATE) AS IssuedAt, {h("'paid:' || m.InvoiceID", 30)} AS paid_h
  FROM matching m
  JOIN Appointments a ON a.AppointmentID = m.AppointmentID
  LEFT JOIN PatientCoverage c ON c.PatientID = m.patient_id
  LEFT JOIN plan_dim p ON p.plan_id = c.InsuranceID
),
invoices_ord AS (
  SELECT src_ord, InvoiceID, AppointmentID, PatientID, InsuranceID, FacilityID, BillingStatus, TotalCharge,
         InsuranceCovered, TotalCharge - InsuranceCovered AS PatientResponsibility, IssuedAt,
         CASE WHEN BillingStatus = 'Settled' THEN CAST(IssuedAt + CAST(10 + paid_h AS INTEGER) AS DATE) END AS PaidAt
  FROM inv_calc
),
Invoices AS (SELECT * EXCLUDE (src_ord) FROM invoices_ord),
first_proc AS (
  SELECT AppointmentID, min(ProcedureRecordID) AS pid, arg_min(ProcedureName, ProcedureRecordID) AS pname
  FROM MedicalProcedures GROUP BY AppointmentID
),
alloc AS (
  SELECT i.src_ord, i.InvoiceID, i.TotalCharge AS t, fp.pid, fp.pname,
         i.AppointmentID IN (SELECT AppointmentID FROM LabResults) AS lab,
         i.AppointmentID IN (SELECT AppointmentID FROM Prescriptions) AS rx
  FROM invoices_ord i LEFT JOIN first_proc fp ON fp.AppointmentID = i.AppointmentID
),
alloc2 AS (
  SELECT *, CAST(trunc(CAST(t AS DOUBLE) * CAST(0.18 AS DOUBLE)) AS BIGINT) AS fac,
         CAST(trunc(CAST(t AS DOUBLE) * CASE WHEN lab AND rx THEN CAST(0.24 AS DOUBLE)
                                            WHEN lab THEN CAST(0.32999999999999996 AS DOUBLE)
                                            WHEN rx THEN CAST(0.35 AS DOUBLE)
                                            ELSE CAST(0.43999999999999995 AS DOUBLE) END) AS BIGINT) AS prof,
         CAST(trunc(CAST(t AS DOUBLE) * CAST(0.38 AS DOUBLE)) AS BIGINT) AS proc38,
         CAST(trunc(CAST(t AS DOUBLE) * CAST(0.11 AS DOUBLE)) AS BIGINT) AS diag11
  FROM alloc
),
line_rows AS (
  SELECT src_ord, 1 AS k, InvoiceID, CAST(NULL AS BIGINT) AS pid, 'Facility' AS cat, 'Facility fee' AS descr, fac AS amt FROM alloc2
  UNION ALL SELECT src_ord, 2, InvoiceID, NULL, 'Professional', 'Physician services', prof FROM alloc2
  UNION ALL SELECT src_ord, 3, InvoiceID, pid, 'Procedure', pname,
               CASE WHEN NOT lab AND NOT rx THEN t - fac - prof ELSE proc38 END FROM alloc2
  UNION ALL SELECT src_ord, 4, InvoiceID, NULL, 'Diagnostics', 'Diagnostic review',
               CASE WHEN rx THEN diag11 ELSE t - fac - prof - proc38 END FROM alloc2 WHERE lab
  UNION ALL SELECT src_ord, 5, InvoiceID, NULL, 'Pharmacy', 'Medication management',
               t - fac - prof - proc38 - CASE WHEN lab THEN diag11 ELSE 0 END FROM alloc2 WHERE rx
),
InvoiceLineItems AS (
  SELECT row_number() OVER (ORDER BY src_ord, k) AS LineItemID, InvoiceID, pid AS ProcedureRecordID,
         cat AS ChargeCategory, descr AS ChargeDescription, amt AS Amount
  FROM line_rows
),
Facilities AS (
  SELECT facility_id AS FacilityID, facility_name AS FacilityName, facility_type AS FacilityType, city AS City,
         state_code AS StateCode, region AS Region, bed_capacity AS BedCapacity FROM facility_dim
),
InsurancePlans AS (
  SELECT plan_id AS InsuranceID, payer_name AS PayerName, plan_name AS PlanName, plan_type AS PlanType,
         coverage_rate AS CoverageRate FROM plan_dim
),
Medications AS (
  SELECT medication_id AS MedicationID, medication_name AS MedicationName, category AS Category, form AS Form,
         unit_cost AS UnitCost FROM medication_dim
)
"""

_VISIT_COLS = (
    "AppointmentID, AppointmentDate, AppointmentTime, PatientID, DoctorID, FacilityID, VisitType, "
    "AppointmentStatus, EncounterChannel"
)


def _wh(select: str) -> str:
    return "WITH " + WAREHOUSE_CTES + select


_TABLES = [
    "Facilities", "Patients", "Doctors", "InsurancePlans", "PatientCoverage", "Appointments",
    "MedicalProcedures", "Medications", "Prescriptions", "LabResults", "Invoices", "InvoiceLineItems",
]

_RAW_NAME = "(first_name || ' ' || last_name)"

ORACLE_SQL: dict[str, str] = {
    "patients_table": _wh("SELECT * FROM Patients"),
    "patient_coverage_table": _wh("SELECT * FROM PatientCoverage"),
    "doctors_table": _wh("SELECT * FROM Doctors"),
    "feed_visits": _wh(f"SELECT {_VISIT_COLS} FROM feed_visits"),
    "schedule_slots": _wh(f"SELECT {_VISIT_COLS} FROM slots"),
    "backfill_visits": _wh("SELECT * FROM backfills"),
    "invoice_matching": _wh("SELECT InvoiceID, AppointmentID FROM matching"),
    "appointments_table": _wh("SELECT * FROM Appointments"),
    "feed_procedures": _wh("SELECT * FROM MedicalProcedures WHERE ProcedureRecordID <= (SELECT count(*) FROM feed_procs)"),
    "backfill_procedures": _wh("SELECT * FROM MedicalProcedures WHERE ProcedureRecordID > (SELECT count(*) FROM feed_procs)"),
    "procedures_table": _wh("SELECT * FROM MedicalProcedures"),
    "prescriptions_table": _wh("SELECT * FROM Prescriptions"),
    "lab_results_table": _wh("SELECT * FROM LabResults"),
    "invoices_table": _wh("SELECT * FROM Invoices"),
    "invoice_line_items": _wh("SELECT * FROM InvoiceLineItems"),
    "warehouse_build": _wh(
        " UNION ALL ".join(f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in _TABLES)
    ),
    "billing_reconciliation_audit": _wh(
        """
        SELECT CAST((SELECT count(*) FROM Invoices) AS BIGINT) AS invoices,
               CAST((SELECT count(*) FROM InvoiceLineItems) AS BIGINT) AS lines,
               CAST((SELECT count(*) FROM Invoices i LEFT JOIN (SELECT InvoiceID, sum(Amount) AS s FROM InvoiceLineItems GROUP BY 1) l
                     USING (InvoiceID) WHERE l.s IS NULL OR l.s <> i.TotalCharge) AS BIGINT) AS unbalanced_invoices,
               CAST((SELECT count(*) FROM Invoices WHERE InsuranceCovered + PatientResponsibility <> TotalCharge
                     OR InsuranceCovered < 0 OR PatientResponsibility < 0) AS BIGINT) AS bad_splits,
               CAST((SELECT count(*) FROM InvoiceLineItems WHERE InvoiceID NOT IN (SELECT InvoiceID FROM Invoices)) AS BIGINT) AS orphan_lines,
               CAST((SELECT sum(TotalCharge) FROM Invoices) AS BIGINT) AS billed_total,
               CAST((SELECT sum(Amount) FROM InvoiceLineItems) AS BIGINT) AS line_total
        """
    ),
    "monthly_facility_revenue": _wh(
        """SELECT f.FacilityName, strftime(i.IssuedAt, '%Y-%m') AS RevenueMonth, CAST(sum(TotalCharge) AS BIGINT) AS GrossRevenue,
                  CAST(sum(PatientResponsibility) AS BIGINT) AS PatientBalance
           FROM Invoices i JOIN Facilities f USING (FacilityID) GROUP BY 1, 2"""
    ),
    "upcoming_by_specialty": _wh(
        f"""SELECT a.AppointmentDate, d.Specialization, CAST(count(*) AS BIGINT) AS ScheduledVisits
            FROM Appointments a JOIN Doctors d USING (DoctorID)
            WHERE a.AppointmentStatus IN ('Scheduled', 'Confirmed')
              AND a.AppointmentDate BETWEEN {AS_OF} AND CAST({AS_OF} + 14 AS DATE) GROUP BY 1, 2"""
    ),
    "payer_settlement_rate": _wh(
        """SELECT PayerName, CAST(count(*) AS BIGINT) AS InvoiceCount,
                  CAST((2000 * count_if(BillingStatus = 'Settled') + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS SettlementRatePct
           FROM Invoices JOIN InsurancePlans USING (InsuranceID) GROUP BY 1"""
    ),
    "facility_lab_alerts": _wh(
        """SELECT FacilityName, ResultFlag, CAST(count(*) AS BIGINT) AS AlertCount FROM LabResults JOIN Facilities USING (FacilityID)
           WHERE ResultFlag IN ('Attention', 'Critical') GROUP BY 1, 2"""
    ),
    "medication_utilization": _wh(
        """SELECT m.Category, CAST(count(*) AS BIGINT) AS ActivePrescriptions FROM Prescriptions p JOIN Medications m USING (MedicationID)
           WHERE PrescriptionStatus IN ('Active', 'Planned') GROUP BY 1"""
    ),
    "procedure_family_revenue": _wh(
        """SELECT p.ProcedureFamily, CAST(sum(l.Amount) AS BIGINT) AS Revenue FROM InvoiceLineItems l
           JOIN MedicalProcedures p USING (ProcedureRecordID) GROUP BY 1"""
    ),
    "multi_specialty_patients": _wh(
        """SELECT a.PatientID, p.FirstName || ' ' || p.LastName AS PatientName,
                  CAST(count(DISTINCT d.Specialization) AS BIGINT) AS SpecialtyCount
           FROM Appointments a JOIN Doctors d USING (DoctorID) JOIN Patients p USING (PatientID)
           GROUP BY 1, 2 HAVING count(DISTINCT d.Specialization) >= 3"""
    ),
    "top_billing_specialties": _wh(
        """SELECT d.Specialization, CAST(sum(i.TotalCharge) AS BIGINT) AS GrossRevenue,
                  CAST(count(DISTINCT i.AppointmentID) AS BIGINT) AS VisitCount
           FROM Invoices i JOIN Appointments a USING (AppointmentID) JOIN Doctors d ON d.DoctorID = a.DoctorID
           GROUP BY 1 ORDER BY GrossRevenue DESC, Specialization LIMIT 10"""
    ),
    "facility_care_mix": _wh(
        """SELECT f.FacilityName,
                  CAST((SELECT count(*) FROM Appointments a WHERE a.FacilityID = f.FacilityID) AS BIGINT) AS Visits,
                  CAST((SELECT count(*) FROM LabResults l WHERE l.FacilityID = f.FacilityID) AS BIGINT) AS LabPanels,
                  CAST((SELECT count(*) FROM Prescriptions r JOIN Appointments a USING (AppointmentID)
                        WHERE a.FacilityID = f.FacilityID) AS BIGINT) AS Prescriptions
           FROM Facilities f"""
    ),
    "patient_exposure": _wh(
        """SELECT p.FirstName || ' ' || p.LastName AS PatientName, min(ip.PayerName) AS PayerName,
                  CAST(sum(i.TotalCharge) AS BIGINT) AS GrossCharges, CAST(sum(i.InsuranceCovered) AS BIGINT) AS InsuranceCovered,
                  CAST(sum(i.PatientResponsibility) AS BIGINT) AS PatientResponsibility
           FROM Invoices i LEFT JOIN InsurancePlans ip USING (InsuranceID) LEFT JOIN Patients p USING (PatientID)
           GROUP BY i.PatientID, p.FirstName, p.LastName
           ORDER BY PatientResponsibility DESC, i.PatientID LIMIT 20"""
    ),
    "revenue_share_of_peak": _wh(
        """SELECT period, revenue, CASE WHEN max(revenue) OVER () = 0 THEN NULL ELSE revenue / max(revenue) OVER () END AS share,
                  revenue = max(revenue) OVER () AS is_peak
           FROM (SELECT strftime(IssuedAt, '%Y-%m') AS period, CAST(sum(TotalCharge) AS BIGINT) AS revenue FROM Invoices GROUP BY 1)"""
    ),
    "visit_kpis": _wh(
        f"""SELECT CAST(count(*) AS BIGINT) AS totalAppointments,
                   CAST(sum(CASE WHEN AppointmentDate >= {AS_OF} THEN 1 ELSE 0 END) AS BIGINT) AS scheduledVisits,
                   CAST(sum(CASE WHEN AppointmentStatus = 'Completed' THEN 1 ELSE 0 END) AS BIGINT) AS completedVisits
            FROM Appointments"""
    ),
    "revenue_kpis": _wh(
        """SELECT CAST(coalesce(sum(TotalCharge), 0) AS BIGINT) AS grossRevenue,
                  coalesce(avg(CAST(TotalCharge AS DOUBLE)), 0) AS avgInvoice,
                  coalesce(avg(CASE WHEN TotalCharge > 0 THEN CAST(InsuranceCovered AS DOUBLE) / TotalCharge END), 0) AS coverageRate
           FROM Invoices"""
    ),
    "abnormal_lab_count": _wh(
        "SELECT CAST(count(*) AS BIGINT) AS abnormalLabs FROM LabResults WHERE ResultFlag IN ('Attention', 'Critical')"
    ),
    "leading_facility": _wh(
        """SELECT f.FacilityName AS facility, x.visitCount, x.revenue FROM (
             SELECT a.FacilityID, CAST(count(*) AS BIGINT) AS visitCount, CAST(coalesce(sum(r.rev), 0) AS BIGINT) AS revenue
             FROM Appointments a LEFT JOIN (SELECT AppointmentID, sum(TotalCharge) AS rev FROM Invoices GROUP BY 1) r USING (AppointmentID)
             GROUP BY 1 ORDER BY revenue DESC, visitCount DESC, FacilityID LIMIT 1) x
           LEFT JOIN Facilities f USING (FacilityID)"""
    ),
    "revenue_trend": _wh(
        """SELECT strftime(IssuedAt, '%Y-%m') AS period, CAST(sum(TotalCharge) AS BIGINT) AS revenue
           FROM Invoices GROUP BY 1 ORDER BY 1 LIMIT 18"""
    ),
    "department_load": _wh(
        """SELECT d.Specialization AS specialty, CAST(count(*) AS BIGINT) AS visits, CAST(count(DISTINCT a.PatientID) AS BIGINT) AS patients
           FROM Appointments a JOIN Doctors d USING (DoctorID) GROUP BY 1 ORDER BY visits DESC, specialty LIMIT 8"""
    ),
    "payer_mix": _wh(
        """SELECT i.InsuranceID AS insuranceId, ip.PayerName AS payer, CAST(count(DISTINCT i.InvoiceID) AS BIGINT) AS invoices,
                  CAST(sum(i.TotalCharge) AS BIGINT) AS revenue
           FROM Invoices i LEFT JOIN InsurancePlans ip USING (InsuranceID) GROUP BY 1, 2 ORDER BY revenue DESC, insuranceId LIMIT 6"""
    ),
    "schedule_view": _wh(
        f"""SELECT a.AppointmentID AS id, a.AppointmentDate AS date, a.AppointmentTime AS time, a.AppointmentStatus AS status,
                   a.VisitType AS visitType, p.FirstName || ' ' || p.LastName AS patient, d.DoctorName AS doctor,
                   d.Specialization AS specialty, f.FacilityName AS facility
            FROM Appointments a JOIN Doctors d USING (DoctorID) LEFT JOIN Patients p USING (PatientID)
            LEFT JOIN Facilities f ON f.FacilityID = a.FacilityID
            ORDER BY CASE WHEN a.AppointmentDate >= {AS_OF} THEN 0 ELSE 1 END, abs(a.AppointmentDate - {AS_OF}),
                     a.AppointmentTime, a.AppointmentID LIMIT 12"""
    ),
    "lab_alert_feed": _wh(
        """SELECT l.LabResultID AS id, l.CollectedAt AS collectedAt, l.TestName AS testName, l.ResultValue AS value, l.Unit AS unit,
                  l.ResultFlag AS flag, p.FirstName || ' ' || p.LastName AS patient, f.FacilityName AS facility
           FROM LabResults l LEFT JOIN Patients p USING (PatientID) LEFT JOIN Facilities f ON f.FacilityID = l.FacilityID
           WHERE l.ResultFlag IN ('Attention', 'Critical')
           ORDER BY CASE WHEN l.ResultFlag = 'Critical' THEN 0 ELSE 1 END, l.CollectedAt DESC, l.LabResultID LIMIT 10"""
    ),
    "dimension_options": """SELECT facility_id AS id, facility_name AS name, facility_type AS type, city, state_code AS state
                            FROM facility_dim""",
    "specialty_options": _wh("SELECT DISTINCT Specialization AS name FROM Doctors"),
    "visit_kpis_by_slice": _wh(
        f"""SELECT a.FacilityID AS facility_id, d.Specialization AS specialty, CAST(count(*) AS BIGINT) AS totalAppointments,
                   CAST(sum(CASE WHEN AppointmentDate >= {AS_OF} THEN 1 ELSE 0 END) AS BIGINT) AS scheduledVisits,
                   CAST(sum(CASE WHEN AppointmentStatus = 'Completed' THEN 1 ELSE 0 END) AS BIGINT) AS completedVisits
            FROM Appointments a JOIN Doctors d USING (DoctorID)
            GROUP BY GROUPING SETS ((a.FacilityID, d.Specialization), (a.FacilityID), (d.Specialization), ())"""
    ),
    "featured_patients": _wh(
        """SELECT p.PatientID AS id, p.FirstName || ' ' || p.LastName AS name, CAST(coalesce(b.billed, 0) AS BIGINT) AS billed
           FROM Patients p LEFT JOIN (SELECT PatientID, sum(TotalCharge) AS billed FROM Invoices GROUP BY 1) b USING (PatientID)
           ORDER BY billed DESC, name, id LIMIT 8"""
    ),
    "patient_search": _wh(
        """SELECT PatientID AS id, FirstName || ' ' || LastName AS name, Email AS email FROM Patients
           WHERE lower(FirstName || ' ' || LastName) LIKE '%mar%' OR lower(Email) LIKE '%mar%'
           ORDER BY CASE WHEN lower(FirstName || ' ' || LastName) = 'mar' THEN 0 WHEN lower(Email) = 'mar' THEN 1
                         WHEN starts_with(lower(FirstName || ' ' || LastName), 'mar') THEN 2 ELSE 3 END, PatientID DESC LIMIT 10"""
    ),
    "patient_profile": _wh(
        """SELECT p.PatientID AS id, p.FirstName || ' ' || p.LastName AS name, p.Email AS email, p.DateOfBirth AS dateOfBirth,
                  p.Sex AS sex, p.City AS city, p.StateCode AS state, ip.PayerName AS payer, ip.PlanName AS planName,
                  c.MemberNumber AS memberNumber
           FROM Patients p LEFT JOIN PatientCoverage c ON c.PatientID = p.PatientID AND c.IsPrimary
           LEFT JOIN InsurancePlans ip ON ip.InsuranceID = c.InsuranceID"""
    ),
    "patient_summary": _wh(
        """SELECT p.PatientID AS id,
                  CAST(coalesce((SELECT count(*) FROM Appointments a WHERE a.PatientID = p.PatientID), 0) AS BIGINT) AS appointments,
                  CAST(coalesce((SELECT count(*) FROM MedicalProcedures m JOIN Appointments a USING (AppointmentID)
                                 WHERE a.PatientID = p.PatientID), 0) AS BIGINT) AS procedures,
                  CAST(coalesce((SELECT count(*) FROM LabResults l WHERE l.PatientID = p.PatientID), 0) AS BIGINT) AS labs,
                  CAST(coalesce((SELECT count(*) FROM Prescriptions r WHERE r.PatientID = p.PatientID), 0) AS BIGINT) AS medications,
                  CAST(coalesce((SELECT sum(TotalCharge) FROM Invoices i WHERE i.PatientID = p.PatientID), 0) AS BIGINT) AS billed
           FROM Patients p"""
    ),
    "raw_patient_appointments": """SELECT a.patient_id AS PatientID, a.appointment_id AS AppointmentID, a.visit_date AS Date,
                                          a.visit_time AS Time, d.doctor_name AS DoctorName, d.specialization AS Specialization
                                   FROM appointment_feed a JOIN doctor_feed d USING (doctor_id)""",
    "raw_daily_appointments": """SELECT visit_date AS Date, CAST(count(*) AS BIGINT) AS TotalAppointments
                                 FROM appointment_feed GROUP BY 1""",
    "raw_most_active_doctors": """SELECT d.doctor_name AS DoctorName, d.specialization AS Specialization,
                                         CAST(count(*) AS BIGINT) AS TotalAppointments
                                  FROM appointment_feed a JOIN doctor_feed d USING (doctor_id)
                                  GROUP BY d.doctor_id, d.doctor_name, d.specialization
                                  ORDER BY TotalAppointments DESC, DoctorName, Specialization, d.doctor_id LIMIT 5""",
    "raw_billing_per_patient": f"""SELECT {_RAW_NAME} AS PatientName, CAST(sum(b.amount) AS BIGINT) AS TotalBilled
                                   FROM billing_feed b JOIN patient_feed p USING (patient_id) GROUP BY 1""",
    "raw_common_procedures": """SELECT procedure_name AS ProcedureName, CAST(count(*) AS BIGINT) AS TimesPerformed
                                FROM procedure_feed GROUP BY 1 ORDER BY TimesPerformed DESC, ProcedureName LIMIT 10""",
    "raw_upcoming_appointments": f"""SELECT a.appointment_id AS AppointmentID, a.visit_date AS Date, a.visit_time AS Time,
                                            {_RAW_NAME} AS PatientName, d.doctor_name AS DoctorName
                                     FROM appointment_feed a JOIN patient_feed p USING (patient_id)
                                     JOIN doctor_feed d ON d.doctor_id = a.doctor_id WHERE a.visit_date >= {AS_OF}""",
    "raw_multi_doctor_patients": f"""SELECT a.patient_id AS PatientID, {_RAW_NAME} AS PatientName,
                                            CAST(count(DISTINCT a.doctor_id) AS BIGINT) AS DoctorCount
                                     FROM appointment_feed a JOIN patient_feed p USING (patient_id)
                                     GROUP BY 1, 2 HAVING count(DISTINCT a.doctor_id) > 1""",
    "raw_doctor_billing": """SELECT d.doctor_name AS DoctorName, CAST(sum(b.total) AS BIGINT) AS TotalRevenue
                             FROM appointment_feed a JOIN doctor_feed d USING (doctor_id)
                             JOIN (SELECT patient_id, sum(amount) AS total FROM billing_feed GROUP BY 1) b USING (patient_id)
                             GROUP BY 1""",
    "raw_procedure_date_billing": """SELECT pr.procedure_name AS ProcedureName, a.visit_date AS Date, CAST(sum(b.total) AS BIGINT) AS TotalCharged
                                     FROM procedure_feed pr JOIN appointment_feed a USING (appointment_id)
                                     JOIN (SELECT patient_id, sum(amount) AS total FROM billing_feed GROUP BY 1) b USING (patient_id)
                                     GROUP BY 1, 2""",
    "raw_feed_totals": """SELECT (SELECT CAST(count(*) AS BIGINT) FROM patient_feed) AS patients,
                                 (SELECT CAST(count(*) AS BIGINT) FROM appointment_feed) AS appointments,
                                 (SELECT CAST(sum(amount) AS BIGINT) FROM billing_feed) AS totalBilling""",
    "raw_feed_profile": f"""
        SELECT 'patient_feed' AS feed, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT patient_id) AS BIGINT) AS key_values,
               CAST(count(patient_id) - count(DISTINCT patient_id) AS BIGINT) AS repeated_key_rows, CAST(0 AS BIGINT) AS orphan_rows
        FROM patient_feed
        UNION ALL
        SELECT 'doctor_feed', count(*), count(DISTINCT doctor_id), count(doctor_id) - count(DISTINCT doctor_id), 0 FROM doctor_feed
        UNION ALL
        SELECT 'appointment_feed', count(*), count(DISTINCT appointment_id), count(appointment_id) - count(DISTINCT appointment_id),
               count(*) FILTER (WHERE patient_id NOT IN (SELECT patient_id FROM patient_feed WHERE patient_id IS NOT NULL)
                                OR doctor_id NOT IN (SELECT doctor_id FROM doctor_feed WHERE doctor_id IS NOT NULL))
        FROM appointment_feed
        UNION ALL
        SELECT 'procedure_feed', count(*), count(DISTINCT procedure_id), count(procedure_id) - count(DISTINCT procedure_id),
               count(*) FILTER (WHERE appointment_id NOT IN (SELECT appointment_id FROM appointment_feed WHERE appointment_id IS NOT NULL))
        FROM procedure_feed
        UNION ALL
        SELECT 'billing_feed', count(*), count(DISTINCT {strip('invoice_id')}),
               count({strip('invoice_id')}) - count(DISTINCT {strip('invoice_id')}),
               count(*) FILTER (WHERE patient_id NOT IN (SELECT patient_id FROM patient_feed WHERE patient_id IS NOT NULL))
        FROM billing_feed""",
    "dropped_feed_rows": """
        SELECT 'patient_feed' AS feed, src_ord, 'repeated_id' AS reason FROM
          (SELECT src_ord, row_number() OVER (PARTITION BY patient_id ORDER BY src_ord) AS rn FROM patient_feed) WHERE rn > 1
        UNION ALL SELECT 'doctor_feed', src_ord, 'repeated_id' FROM
          (SELECT src_ord, row_number() OVER (PARTITION BY doctor_id ORDER BY src_ord) AS rn FROM doctor_feed) WHERE rn > 1
        UNION ALL SELECT 'appointment_feed', src_ord, 'repeated_id' FROM
          (SELECT src_ord, row_number() OVER (PARTITION BY appointment_id ORDER BY src_ord) AS rn FROM appointment_feed) WHERE rn > 1
        UNION ALL SELECT 'procedure_feed', src_ord, 'unknown_visit' FROM procedure_feed
          WHERE appointment_id NOT IN (SELECT appointment_id FROM appointment_feed WHERE appointment_id IS NOT NULL)
            AND NOT coalesce(appointment_id BETWEEN (SELECT max(appointment_id) FROM appointment_feed) + 1
                                                AND (SELECT max(appointment_id) FROM appointment_feed) + 24, false)""",
}


_REQUIRED = [
    "first_name", "last_name", "facility_id", "specialty", "appointment_date",
    "appointment_time", "visit_type", "status", "insurance_id",
]


def _blank(c: str) -> str:
    return f"({c} IS NULL OR {strip(c)} = '')"


def _optional(c: str, default: str, blank_means_default: bool) -> str:
    absent = f"{c} IS NULL OR {c} = ''" + (f" OR {_blank(c)}" if blank_means_default else "")
    return f"CASE WHEN {absent} THEN {_q(default)} ELSE {strip(c)} END"


def _real_date(t: str) -> str:
    return f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END"


INTAKE_CTES = f"""
req AS (
  SELECT *, {', '.join(f'{_blank(c)} AS b_{c}' for c in _REQUIRED + ['bill_amount', 'medication_id', 'date_of_birth', 'email'])},
         {strip('facility_id')} AS fac_t, {strip('insurance_id')} AS ins_t, {strip('bill_amount')} AS bill_t,
         {strip('medication_id')} AS med_t, {strip('appointment_date')} AS date_t, {strip('appointment_time')} AS time_t,
         {strip('date_of_birth')} AS dob_t
  FROM encounter_requests
),
checked AS (
  SELECT *,
    ({' OR '.join(f'b_{c}' for c in _REQUIRED)}) AS any_missing,
    concat_ws(', ', {', '.join(f"CASE WHEN b_{c} THEN '{c}' END" for c in _REQUIRED)}) AS missing_list,
    (NOT regexp_full_match(fac_t, '[+-]?[0-9]+') OR NOT regexp_full_match(ins_t, '[+-]?[0-9]+')
     OR (NOT b_bill_amount AND NOT regexp_full_match(bill_t, '[+-]?[0-9]+'))
     OR (NOT b_medication_id AND NOT regexp_full_match(med_t, '[+-]?[0-9]+'))) AS bad_int,
    coalesce(TRY_CAST(ins_t AS BIGINT) IN (SELECT plan_id FROM plan_dim), false) AS plan_ok,
    (coalesce(TRY_CAST(fac_t AS BIGINT) IN (SELECT facility_id FROM facility_dim), false)
     AND (b_medication_id OR coalesce(TRY_CAST(med_t AS BIGINT) IN (SELECT medication_id FROM medication_dim), false))
     AND {_real_date('date_t')} IS NOT NULL
     AND (b_date_of_birth OR {_real_date('dob_t')} IS NOT NULL)
     AND coalesce(regexp_full_match(time_t, '([01][0-9]|2[0-3]):[0-5][0-9]'), false)) AS values_ok
  FROM req
),
reasons AS (
  SELECT *, CASE WHEN any_missing THEN 'missing' WHEN bad_int THEN 'bad_integer' WHEN NOT plan_ok THEN 'bad_plan'
                 WHEN NOT values_ok THEN 'bad_value' END AS reason
  FROM checked
),
validation AS (
  SELECT src_ord, reason IS NULL AS accepted, reason, CASE WHEN any_missing THEN missing_list END AS missing_fields,
         CASE WHEN reason IS NULL THEN 'Encounter accepted'
              WHEN reason = 'missing' THEN 'Missing required fields: ' || missing_list
              WHEN reason = 'bad_integer' THEN 'Facility, plan, amount and drug must be whole numbers'
              WHEN reason = 'bad_plan' THEN 'Unknown insurance plan'
              ELSE 'Unknown facility or drug, or an invalid date or time' END AS message
  FROM reasons
),
acc AS (
  SELECT src_ord, row_number() OVER (ORDER BY src_ord) AS r,
         {strip('first_name')} AS first_name, {strip('last_name')} AS last_name, CAST(fac_t AS BIGINT) AS facility_id,
         {strip('specialty')} AS specialty, {_real_date('date_t')} AS appointment_date, time_t AS appointment_time,
         {strip('visit_type')} AS visit_type, {strip('status')} AS status, CAST(ins_t AS BIGINT) AS insurance_id,
         CASE WHEN b_email THEN lower({strip('first_name')} || '.' || {strip('last_name')} || '@demo.local')
              ELSE {strip('email')} END AS email,
         CASE WHEN b_date_of_birth THEN DATE '1989-01-15' ELSE {_real_date('dob_t')} END AS date_of_birth,
         {_optional('sex', 'Female', False)} AS sex, {_optional('city', 'San Francisco', False)} AS city,
         {_optional('state_code', 'CA', True)} AS state_code,
         {_optional('procedure_name', 'Clinical follow-up', False)} AS procedure_name,
         CASE WHEN b_bill_amount THEN 0 ELSE CAST(bill_t AS BIGINT) END AS bill_amount,
         CASE WHEN b_medication_id THEN NULL ELSE CAST(med_t AS BIGINT) END AS medication_id,
         {_optional('lab_flag', 'None', False)} AS lab_flag,
         {_optional('lab_test_name', 'Basic Metabolic Panel', False)} AS lab_test_name
  FROM reasons WHERE reason IS NULL
),
maxima AS (
  SELECT (SELECT coalesce(max(PatientID), 0) FROM Patients) AS pat, (SELECT coalesce(max(CoverageID), 0) FROM PatientCoverage) AS cov,
         (SELECT coalesce(max(AppointmentID), 0) FROM Appointments) AS appt,
         (SELECT coalesce(max(ProcedureRecordID), 0) FROM MedicalProcedures) AS proc,
         (SELECT coalesce(max(PrescriptionID), 0) FROM Prescriptions) AS rx, (SELECT coalesce(max(LabResultID), 0) FROM LabResults) AS lab,
         (SELECT coalesce(max(LineItemID), 0) FROM InvoiceLineItems) AS line, (SELECT coalesce(max(DoctorID), 0) FROM Doctors) AS doc,
         (SELECT count(*) FROM Invoices WHERE starts_with(InvoiceID, 'demo-')) AS demo
),
staffed AS (
  SELECT Specialization, FacilityID, first(DoctorID ORDER BY DoctorName, DoctorID) AS existing FROM Doctors GROUP BY 1, 2
),
acc_doc AS (
  SELECT a.*, s.existing FROM acc a LEFT JOIN staffed s ON s.Specialization = a.specialty AND s.FacilityID = a.facility_id
),
creators AS (
  SELECT specialty, facility_id, creator, (SELECT doc FROM maxima) + row_number() OVER (ORDER BY creator) AS new_id
  FROM (SELECT specialty, facility_id, min(src_ord) AS creator FROM acc_doc WHERE existing IS NULL GROUP BY 1, 2)
),
accepted AS (
  SELECT a.*, coalesce(a.existing, c.new_id) AS DoctorID, (a.existing IS NULL AND a.src_ord = c.creator) AS created,
         m.pat + a.r AS PatientID, m.cov + a.r AS CoverageID, m.appt + a.r AS AppointmentID, m.proc + a.r AS ProcedureRecordID
  FROM acc_doc a LEFT JOIN creators c ON c.specialty = a.specialty AND c.facility_id = a.facility_id CROSS JOIN maxima m
)
"""


def _intake(select: str) -> str:
    return "WITH " + WAREHOUSE_CTES + "," + INTAKE_CTES + select


ORACLE_SQL.update({
    "encounter_validation": "WITH " + INTAKE_CTES.split("acc AS (")[0].rstrip().rstrip(",") + " SELECT * FROM validation",
    "intake_doctor_resolution": _intake("SELECT src_ord, DoctorID, created FROM accepted"),
    "intake_new_patients": _intake(
        f"""SELECT src_ord, PatientID, first_name AS FirstName, last_name AS LastName, email AS Email,
                   date_of_birth AS DateOfBirth, sex AS Sex, city AS City, state_code AS StateCode, CoverageID,
                   insurance_id AS InsuranceID, printf('MBR-%06d', PatientID) AS MemberNumber,
                   'GRP-' || CAST(1000 + PatientID AS VARCHAR) AS GroupNumber, {AS_OF} AS EffectiveDate,
                   'Active' AS CoverageStatus FROM accepted"""
    ),
    "intake_visits_and_procedures": _intake(
        f"""SELECT src_ord, AppointmentID, appointment_date AS AppointmentDate, appointment_time AS AppointmentTime,
                   PatientID, DoctorID, facility_id AS FacilityID, visit_type AS VisitType, status AS AppointmentStatus,
                   {CH('specialty')} AS EncounterChannel, ProcedureRecordID, procedure_name AS ProcedureName,
                   {FAM('procedure_name')} AS ProcedureFamily, {ACU('procedure_name')} AS AcuityLevel FROM accepted"""
    ),
    "intake_prescriptions": _intake(
        f"""SELECT (SELECT rx FROM maxima) + row_number() OVER (ORDER BY src_ord) AS PrescriptionID, src_ord, AppointmentID,
                   PatientID, DoctorID, medication_id AS MedicationID, '10 mg' AS Dosage, 'Daily' AS Frequency,
                   CAST(30 AS BIGINT) AS DurationDays, appointment_date AS StartDate,
                   CAST(appointment_date + 30 AS DATE) AS EndDate,
                   CASE WHEN appointment_date >= {AS_OF} THEN 'Planned' ELSE 'Active' END AS PrescriptionStatus
            FROM accepted WHERE medication_id IS NOT NULL"""
    ),
    "intake_labs": _intake(
        """SELECT (SELECT lab FROM maxima) + row_number() OVER (ORDER BY src_ord) AS LabResultID, src_ord, AppointmentID,
                  PatientID, facility_id AS FacilityID, lab_test_name AS TestName, 'Chemistry' AS Category,
                  CASE WHEN lab_flag = 'Critical' THEN CAST(145.0 AS DOUBLE) ELSE CAST(118.0 AS DOUBLE) END AS ResultValue,
                  'mg/dL' AS Unit, '70-110 mg/dL' AS ReferenceRange, lab_flag AS ResultFlag,
                  CAST(strptime(CAST(appointment_date AS VARCHAR) || ' ' || appointment_time, '%Y-%m-%d %H:%M') AS TIMESTAMP) AS CollectedAt,
                  'Final' AS ResultStatus
           FROM accepted WHERE lab_flag NOT IN ('', 'None')"""
    ),
    "intake_invoices": _intake(
        f"""SELECT printf('demo-%06d', (SELECT demo FROM maxima) + b) AS InvoiceID, src_ord, AppointmentID, PatientID,
                   insurance_id AS InsuranceID, facility_id AS FacilityID,
                   CASE WHEN appointment_date >= {AS_OF} THEN 'Pre-bill review' ELSE 'Pending payer' END AS BillingStatus,
                   bill_amount AS TotalCharge, covered AS InsuranceCovered, bill_amount - covered AS PatientResponsibility,
                   CASE WHEN appointment_date >= {AS_OF} THEN appointment_date ELSE CAST(appointment_date + 2 AS DATE) END AS IssuedAt,
                   CAST(NULL AS DATE) AS PaidAt, (SELECT line FROM maxima) + b AS LineItemID
            FROM (SELECT a.*, row_number() OVER (ORDER BY src_ord) AS b,
                         CAST(round_even(CAST(a.bill_amount AS DOUBLE) * p.coverage_rate, 0) AS BIGINT) AS covered
                  FROM accepted a LEFT JOIN plan_dim p ON p.plan_id = a.insurance_id WHERE a.bill_amount > 0)"""
    ),
    "encounter_intake_batch": _intake(
        """SELECT v.src_ord, v.accepted AS success, a.PatientID AS patientId,
                  CASE WHEN v.accepted THEN a.first_name || ' ' || a.last_name END AS patientName,
                  a.AppointmentID AS appointmentId, v.message
           FROM validation v LEFT JOIN accepted a USING (src_ord)"""
    ),
})


ORACLE_SQL.update({
    "patient_timeline": _wh(
        """SELECT id, eventDate, eventType, title, detail, status FROM (
             SELECT *, row_number() OVER (PARTITION BY id ORDER BY eventDate DESC, eventType, title, detail, status) AS rn FROM (
               SELECT a.PatientID AS id, a.AppointmentDate AS eventDate, 'Appointment' AS eventType,
                      d.Specialization || ' visit with Dr. ' || d.DoctorName AS title,
                      a.VisitType || ' at ' || f.FacilityName AS detail, a.AppointmentStatus AS status
               FROM Appointments a LEFT JOIN Doctors d USING (DoctorID) LEFT JOIN Facilities f ON f.FacilityID = a.FacilityID
               UNION ALL
               SELECT a.PatientID, a.AppointmentDate, 'Procedure', m.ProcedureName, m.ProcedureFamily || ' pathway', m.AcuityLevel
               FROM MedicalProcedures m JOIN Appointments a USING (AppointmentID)
               UNION ALL
               SELECT PatientID, CAST(CollectedAt AS DATE), 'Lab', TestName, printf('%.1f', ResultValue) || ' ' || Unit, ResultFlag
               FROM LabResults
               UNION ALL
               SELECT r.PatientID, r.StartDate, 'Medication', m.MedicationName, r.Dosage || ' • ' || r.Frequency, r.PrescriptionStatus
               FROM Prescriptions r LEFT JOIN Medications m USING (MedicationID)
               UNION ALL
               SELECT PatientID, IssuedAt, 'Billing', 'Invoice ' || substr(InvoiceID, 1, 8),
                      '$' || printf('%,d', TotalCharge) || ' total charge', BillingStatus
               FROM Invoices)) WHERE rn <= 18"""
    ),
    "specialties_by_facility": _wh(
        """SELECT a.FacilityID AS facilityId, list_sort(list(DISTINCT d.Specialization)) AS names
           FROM Appointments a JOIN Doctors d USING (DoctorID) GROUP BY 1"""
    ),
    "dashboard_overview": _wh(
        f"""SELECT k.*, r.*, l.*, x.facility, x.visitCount, x.revenue FROM
              (SELECT CAST(count(*) AS BIGINT) AS totalAppointments,
                      CAST(sum(CASE WHEN AppointmentDate >= {AS_OF} THEN 1 ELSE 0 END) AS BIGINT) AS scheduledVisits,
                      CAST(sum(CASE WHEN AppointmentStatus = 'Completed' THEN 1 ELSE 0 END) AS BIGINT) AS completedVisits
               FROM Appointments) k,
              (SELECT CAST(coalesce(sum(TotalCharge), 0) AS BIGINT) AS grossRevenue,
                      coalesce(avg(CAST(TotalCharge AS DOUBLE)), 0) AS avgInvoice,
                      coalesce(avg(CASE WHEN TotalCharge > 0 THEN CAST(InsuranceCovered AS DOUBLE) / TotalCharge END), 0) AS coverageRate
               FROM Invoices) r,
              (SELECT CAST(count(*) AS BIGINT) AS abnormalLabs FROM LabResults WHERE ResultFlag IN ('Attention', 'Critical')) l
            LEFT JOIN (
              SELECT f.FacilityName AS facility, y.visitCount, y.revenue FROM (
                SELECT a.FacilityID, CAST(count(*) AS BIGINT) AS visitCount, CAST(coalesce(sum(rv.rev), 0) AS BIGINT) AS revenue
                FROM Appointments a LEFT JOIN (SELECT AppointmentID, sum(TotalCharge) AS rev FROM Invoices GROUP BY 1) rv USING (AppointmentID)
                GROUP BY 1 ORDER BY revenue DESC, visitCount DESC, FacilityID LIMIT 1) y
              LEFT JOIN Facilities f USING (FacilityID)) x ON true"""
    ),
    "raw_report_highlights": """
        SELECT * FROM (SELECT 'doctor' AS kind, d.doctor_name AS label, CAST(count(*) AS BIGINT) AS total
                       FROM appointment_feed a JOIN doctor_feed d USING (doctor_id)
                       GROUP BY d.doctor_id, d.doctor_name, d.specialization
                       ORDER BY total DESC, d.doctor_name, d.specialization, d.doctor_id LIMIT 1)
        UNION ALL
        SELECT * FROM (SELECT 'procedure', procedure_name, CAST(count(*) AS BIGINT) AS total FROM procedure_feed
                       GROUP BY procedure_name ORDER BY total DESC, procedure_name LIMIT 1)
        UNION ALL
        SELECT * FROM (SELECT 'day', strftime(visit_date, '%Y-%m-%d'), CAST(count(*) AS BIGINT) AS total FROM appointment_feed
                       GROUP BY visit_date ORDER BY total DESC, visit_date LIMIT 1)""",
    "intake_hourly_counts_stream": "WITH " + INTAKE_CTES.split("acc AS (")[0].rstrip().rstrip(",") + """
        SELECT CAST(date_trunc('hour', r.submitted_at) AS TIMESTAMP) AS window_start, CAST(count(*) AS BIGINT) AS requests,
               CAST(count_if(v.accepted) AS BIGINT) AS accepted, CAST(count(*) - count_if(v.accepted) AS BIGINT) AS rejected
        FROM encounter_requests r JOIN validation v USING (src_ord) GROUP BY 1""",
    "encounter_intake_stream": _intake(
        """SELECT v.src_ord, v.accepted AS success, a.PatientID AS patientId,
                  CASE WHEN v.accepted THEN a.first_name || ' ' || a.last_name END AS patientName,
                  a.AppointmentID AS appointmentId, v.message
           FROM validation v LEFT JOIN accepted a USING (src_ord)"""
    ),
    "report_export": _wh(
        """SELECT f.FacilityName, strftime(i.IssuedAt, '%Y-%m') AS RevenueMonth, CAST(sum(TotalCharge) AS BIGINT) AS GrossRevenue,
                  CAST(sum(PatientResponsibility) AS BIGINT) AS PatientBalance
           FROM Invoices i JOIN Facilities f USING (FacilityID) GROUP BY 1, 2"""
    ),
})

_REQUEST_TEXTS = [
    "first_name", "last_name", "facility_id", "specialty", "appointment_date", "appointment_time", "visit_type", "status",
    "insurance_id", "email", "date_of_birth", "sex", "city", "state_code", "procedure_name", "bill_amount", "medication_id",
    "lab_flag", "lab_test_name",
]

ORACLE_SQL.update({
    "payer_aging": _wh(
        f"""SELECT p.PayerName AS payer,
                   CASE WHEN age < 0 THEN 'not issued' WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60'
                        WHEN age <= 90 THEN '61-90' WHEN age <= 120 THEN '91-120' ELSE 'over 120' END AS age_band,
                   count(*) AS open_invoices, CAST(sum(TotalCharge) AS BIGINT) AS open_balance,
                   CAST(sum(InsuranceCovered) AS BIGINT) AS payer_share,
                   CAST(sum(PatientResponsibility) AS BIGINT) AS patient_share, min(IssuedAt) AS oldest_issue
            FROM (SELECT *, date_diff('day', IssuedAt, {AS_OF}) AS age FROM Invoices WHERE BillingStatus <> 'Settled')
            JOIN InsurancePlans p USING (InsuranceID) GROUP BY 1, 2"""
    ),
    "readmission_within_30_days": _wh(
        """, done AS (SELECT * FROM Appointments WHERE AppointmentStatus = 'Completed'),
           days AS (SELECT DISTINCT PatientID, AppointmentDate AS day FROM done),
           marked AS (SELECT a.*, EXISTS (SELECT 1 FROM days b WHERE b.PatientID = a.PatientID
                                          AND b.day - a.AppointmentDate BETWEEN 1 AND 30) AS followed FROM done a)
           SELECT m.FacilityID AS facility_id, d.Specialization AS specialty, f.FacilityName AS facility,
                  count(*) AS completed_visits, CAST(count(*) FILTER (followed) AS BIGINT) AS followed_visits,
                  count(DISTINCT m.PatientID) FILTER (followed) AS patients,
                  count(*) FILTER (followed) / count(*) AS readmission_rate
           FROM marked m JOIN Doctors d USING (DoctorID) JOIN Facilities f ON f.FacilityID = m.FacilityID GROUP BY 1, 2, 3"""
    ),
    "open_lab_alerts": _wh(
        f"""SELECT l.LabResultID AS id, l.PatientID AS patientId, p.FirstName || ' ' || p.LastName AS patient,
                   f.FacilityName AS facility, l.TestName AS testName, l.ResultFlag AS flag,
                   CAST(l.CollectedAt AS DATE) AS collectedOn,
                   CAST(date_diff('day', CAST(l.CollectedAt AS DATE), {AS_OF}) AS BIGINT) AS daysOpen,
                   (SELECT min(AppointmentDate) FROM Appointments a WHERE a.PatientID = l.PatientID
                    AND AppointmentStatus IN ('Scheduled', 'Confirmed')) AS nextVisit
            FROM LabResults l LEFT JOIN Patients p ON p.PatientID = l.PatientID LEFT JOIN Facilities f ON f.FacilityID = l.FacilityID
            WHERE l.ResultFlag IN ('Attention', 'Critical') AND NOT EXISTS (
              SELECT 1 FROM Appointments a WHERE a.PatientID = l.PatientID AND a.AppointmentStatus = 'Completed'
              AND a.AppointmentDate > CAST(l.CollectedAt AS DATE))"""
    ),
    "dashboard_slices": _wh(
        f""", visits AS (SELECT a.*, d.Specialization AS spec FROM Appointments a JOIN Doctors d USING (DoctorID)),
            slices AS (SELECT DISTINCT FacilityID AS f, spec AS s FROM visits WHERE spec IS NOT NULL
                       UNION SELECT FacilityID, NULL FROM visits
                       UNION SELECT NULL, spec FROM visits WHERE spec IS NOT NULL UNION SELECT NULL, NULL),
            held AS (SELECT * FROM slices JOIN visits ON (f IS NULL OR f = FacilityID) AND (s IS NULL OR s = spec)),
            v AS (SELECT f, s, count(*) AS n, count(*) FILTER (AppointmentDate >= {AS_OF}) AS later,
                         count(*) FILTER (AppointmentStatus = 'Completed') AS done FROM held GROUP BY 1, 2),
            i AS (SELECT f, s, sum(TotalCharge) AS gross, avg(CAST(TotalCharge AS DOUBLE)) AS mean,
                         avg(CASE WHEN TotalCharge > 0 THEN CAST(InsuranceCovered AS DOUBLE) / TotalCharge END) AS rate
                  FROM held JOIN Invoices USING (AppointmentID) GROUP BY 1, 2),
            l AS (SELECT f, s, count(*) AS alerts FROM held JOIN LabResults USING (AppointmentID)
                  WHERE ResultFlag IN ('Attention', 'Critical') GROUP BY 1, 2),
            billed AS (SELECT AppointmentID, sum(TotalCharge) AS charge FROM Invoices GROUP BY 1),
            ranked AS (SELECT *, row_number() OVER (PARTITION BY f, s ORDER BY revenue DESC, n DESC, FacilityID) AS place
                       FROM (SELECT f, s, FacilityID, count(*) AS n, coalesce(sum(charge), 0) AS revenue
                             FROM held LEFT JOIN billed USING (AppointmentID) GROUP BY 1, 2, 3))
            SELECT v.f AS facility_id, v.s AS specialty, v.n AS totalAppointments, v.later AS scheduledVisits,
                   v.done AS completedVisits, CAST(coalesce(i.gross, 0) AS BIGINT) AS grossRevenue,
                   coalesce(i.mean, 0) AS avgInvoice, coalesce(i.rate, 0) AS coverageRate, coalesce(l.alerts, 0) AS abnormalLabs,
                   x.FacilityName AS facility, r.n AS visitCount, CAST(r.revenue AS BIGINT) AS revenue
            FROM v LEFT JOIN i ON v.f IS NOT DISTINCT FROM i.f AND v.s IS NOT DISTINCT FROM i.s
            LEFT JOIN l ON v.f IS NOT DISTINCT FROM l.f AND v.s IS NOT DISTINCT FROM l.s
            JOIN ranked r ON v.f IS NOT DISTINCT FROM r.f AND v.s IS NOT DISTINCT FROM r.s AND r.place = 1
            JOIN Facilities x ON x.FacilityID = r.FacilityID"""
    ),
    "resubmitted_encounters": _intake(
        f""", bills AS (SELECT src_ord, bill_amount, printf('demo-%06d', (SELECT demo FROM maxima) + row_number() OVER (ORDER BY src_ord)) AS bill
                        FROM accepted WHERE bill_amount > 0),
            firsts AS (SELECT src_ord, min(src_ord) OVER (PARTITION BY {', '.join(_REQUEST_TEXTS)}) AS first_src_ord FROM encounter_requests)
            SELECT a.src_ord, first_src_ord, a.PatientID AS patientId, a.AppointmentID AS appointmentId, bill AS invoiceId,
                   coalesce(b.bill_amount, 0) AS surplus_charge
            FROM accepted a JOIN firsts USING (src_ord) LEFT JOIN bills b USING (src_ord) WHERE a.src_ord > first_src_ord"""
    ),
    "live_facility_board": _intake(
        f""", v AS (SELECT FacilityID, AppointmentDate AS day, AppointmentStatus AS status FROM Appointments
                    UNION ALL SELECT facility_id, appointment_date, status FROM accepted),
            i AS (SELECT FacilityID, TotalCharge AS charge FROM Appointments JOIN (SELECT AppointmentID, TotalCharge FROM Invoices) USING (AppointmentID)
                  UNION ALL SELECT facility_id, bill_amount FROM accepted WHERE bill_amount > 0),
            l AS (SELECT FacilityID, ResultFlag AS flag FROM LabResults UNION ALL SELECT facility_id, lab_flag FROM accepted)
            SELECT f.FacilityID AS facility_id, f.FacilityName AS facility,
                   (SELECT count(*) FROM v WHERE v.FacilityID = f.FacilityID) AS totalAppointments,
                   (SELECT count(*) FROM v WHERE v.FacilityID = f.FacilityID AND day >= {AS_OF}) AS scheduledVisits,
                   (SELECT count(*) FROM v WHERE v.FacilityID = f.FacilityID AND status = 'Completed') AS completedVisits,
                   CAST((SELECT coalesce(sum(charge), 0) FROM i WHERE i.FacilityID = f.FacilityID) AS BIGINT) AS grossRevenue,
                   (SELECT count(*) FROM l WHERE l.FacilityID = f.FacilityID AND flag IN ('Attention', 'Critical')) AS abnormalLabs
            FROM Facilities f"""
    ),
})

ORACLE_SQL.update({
    "overlapping_prescriptions": _wh(
        """SELECT a.PrescriptionID AS firstId, b.PrescriptionID AS secondId, a.PatientID AS patientId, m.Category AS category,
                  m.MedicationName AS firstDrug, n.MedicationName AS secondDrug, b.StartDate AS overlapStart,
                  least(a.EndDate, b.EndDate) AS overlapEnd, date_diff('day', b.StartDate, least(a.EndDate, b.EndDate)) + 1 AS overlapDays
           FROM Prescriptions a JOIN Prescriptions b ON a.PatientID = b.PatientID AND b.StartDate <= a.EndDate
             AND (a.StartDate < b.StartDate OR a.StartDate = b.StartDate AND a.PrescriptionID < b.PrescriptionID)
           JOIN Medications m ON m.MedicationID = a.MedicationID JOIN Medications n ON n.MedicationID = b.MedicationID AND n.Category = m.Category"""
    ),
    "peak_active_prescriptions": _wh(
        """, placed AS (SELECT FacilityID, StartDate, EndDate FROM Prescriptions JOIN Appointments USING (AppointmentID)),
             days AS (SELECT FacilityID, unnest(generate_series(StartDate, EndDate, INTERVAL 1 DAY))::DATE AS day FROM placed),
             running AS (SELECT FacilityID, day, count(*) AS n FROM days GROUP BY ALL),
             top AS (SELECT FacilityID, day, n FROM running r WHERE n = (SELECT max(n) FROM running s WHERE s.FacilityID = r.FacilityID)),
             stretches AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY FacilityID ORDER BY day) AS INTEGER) AS stretch FROM top)
           SELECT FacilityID AS facility_id, FacilityName AS facility, coalesce(max(n), 0) AS peak, min(day) AS peakStart,
                  max(day) FILTER (stretch = first_stretch) AS peakEnd, nullif(count(day), 0) AS peakDays
           FROM Facilities LEFT JOIN (SELECT *, min(stretch) OVER (PARTITION BY FacilityID) AS first_stretch FROM stretches) USING (FacilityID)
           GROUP BY ALL"""
    ),
    "no_show_followup": _wh(
        f"""SELECT a.PatientID AS patientId, p.FirstName || ' ' || p.LastName AS patient, p.Email AS email, a.AppointmentID AS appointmentId,
                   a.AppointmentDate AS visitDate, a.AppointmentStatus AS status, d.DoctorName AS doctor, d.Specialization AS specialty,
                   f.FacilityName AS facility, date_diff('day', a.AppointmentDate, {AS_OF}) AS daysSince
            FROM (SELECT *, row_number() OVER (PARTITION BY PatientID ORDER BY AppointmentDate DESC, AppointmentTime DESC, AppointmentID DESC) AS n
                  FROM Appointments) a
            JOIN Patients p USING (PatientID) JOIN Doctors d USING (DoctorID) JOIN Facilities f ON f.FacilityID = a.FacilityID
            WHERE n = 1 AND AppointmentStatus IN ('Cancelled', 'No Show')"""
    ),
    "doctor_continuity": _wh(
        """, seen AS (SELECT a.FacilityID AS f, d.Specialization AS s, PatientID AS p, DoctorID, count(*) AS n FROM Appointments a
                      JOIN Doctors d USING (DoctorID) WHERE AppointmentStatus = 'Completed' GROUP BY ALL),
             shares AS (SELECT f, s, p, sum(n) AS n, max(n) / sum(n) AS share FROM seen GROUP BY ALL)
           SELECT f AS facility_id, s AS specialty, FacilityName AS facility, CAST(sum(n) AS BIGINT) AS visits, count(*) AS patients,
                  avg(share) AS continuity, count(*) FILTER (n > 1) AS repeat_patients, avg(share) FILTER (n > 1) AS repeat_continuity
           FROM shares JOIN Facilities ON FacilityID = f GROUP BY ALL"""
    ),
    "care_episodes": _wh(
        """, done AS (SELECT *, lag(AppointmentDate) OVER w AS before FROM Appointments WHERE AppointmentStatus = 'Completed'
                      WINDOW w AS (PARTITION BY PatientID ORDER BY AppointmentDate, AppointmentID)),
             held AS (SELECT *, sum(CASE WHEN before IS NULL OR date_diff('day', before, AppointmentDate) > 30 THEN 1 ELSE 0 END)
                      OVER (PARTITION BY PatientID ORDER BY AppointmentDate, AppointmentID) AS episode FROM done),
             bills AS (SELECT AppointmentID, sum(TotalCharge) AS charge FROM Invoices GROUP BY 1)
           SELECT PatientID AS patientId, CAST(episode AS BIGINT) AS episode, min(AppointmentDate) AS startDate, max(AppointmentDate) AS endDate,
                  count(*) AS visits, count(DISTINCT DoctorID) AS doctors, CAST(coalesce(sum(charge), 0) AS BIGINT) AS totalCharge
           FROM held LEFT JOIN bills USING (AppointmentID) GROUP BY ALL"""
    ),
    "time_to_next_visit": _wh(
        f""", done AS (SELECT a.PatientID AS p, AppointmentDate AS day, Specialization AS s FROM Appointments a JOIN Doctors USING (DoctorID)
                       WHERE AppointmentStatus = 'Completed'),
              w AS (SELECT s, (SELECT min(b.day) FROM done b WHERE b.p = a.p AND b.day > a.day) AS back, a.day FROM done a),
              t AS (SELECT s, back IS NOT NULL AS came, date_diff('day', day, coalesce(back, {AS_OF} - 1)) AS days FROM w),
              r AS (SELECT s, days, count(*) AS n FROM t WHERE came GROUP BY ALL),
              k AS (SELECT r.s, r.days, r.n, (SELECT count(*) FROM t WHERE t.s IS NOT DISTINCT FROM r.s AND t.days >= r.days) AS risk FROM r)
            SELECT s AS specialty, days, risk AS at_risk, n AS returned,
                   1 - (SELECT product(1 - q.n / q.risk) FROM k q WHERE q.s IS NOT DISTINCT FROM k.s AND q.days <= k.days) AS share_returned
            FROM k"""
    ),
})

ORACLE_SQL["repeat_submission_alarm"] = f"""
    WITH sent AS (SELECT *, dense_rank() OVER (ORDER BY {', '.join(_REQUEST_TEXTS)}) AS content FROM encounter_requests),
    known AS (SELECT r.src_ord AS arrived, m.src_ord, m.submitted_at FROM sent r JOIN sent m ON m.content = r.content AND m.src_ord <= r.src_ord),
    steps AS (SELECT *, submitted_at - lag(submitted_at) OVER (PARTITION BY arrived ORDER BY submitted_at, src_ord) > INTERVAL 10 MINUTE AS apart FROM known),
    chains AS (SELECT *, count(*) FILTER (apart) OVER (PARTITION BY arrived ORDER BY submitted_at, src_ord) AS chain FROM steps),
    repeats AS (SELECT arrived AS src_ord, min(src_ord) AS first_src_ord FROM chains GROUP BY arrived, chain HAVING count(*) > 1 AND max(src_ord) = arrived)
    SELECT src_ord, first_src_ord, submitted_at, first_name, last_name, facility_id FROM repeats JOIN sent USING (src_ord)"""
