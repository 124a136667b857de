"""Declared schemas of the raw tables.

Raw tables are read with these schemas rather than inferred ones, so a file
with a missing column yields NULLs and codes such as ZIP or drug codes stay
text. Money is ``decimal(18,2)``; timestamps are UTC instants.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)


def _schema(spec: str) -> StructType:
    kinds = {
        "long": LongType(),
        "int": IntegerType(),
        "double": DoubleType(),
        "string": StringType(),
        "ts": TimestampType(),
        "date": DateType(),
        "money": MONEY,
    }
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, kinds[kind], True))
    return StructType(fields)


HOSPITAL_SCHEMAS: dict[str, StructType] = {
    "doctors": _schema(
        "doctor_id long, first_name string, last_name string, specialty string, department_id long,"
        " email string, phone string, license_number string, hire_date ts, status string"
    ),
    "patients": _schema(
        "patient_id long, first_name string, last_name string, date_of_birth ts, gender string,"
        " race string, ethnicity string, address string, city string, state string, zip_code string,"
        " phone string, email string, insurance_provider string, insurance_id string,"
        " primary_doctor_id long, registration_date ts, status string, blood_type string"
    ),
    "encounters": _schema(
        "encounter_id long, patient_id long, encounter_type string, encounter_date ts,"
        " discharge_date ts, department_id long, doctor_id long, admission_source string,"
        " discharge_disposition string, primary_diagnosis_code string, status string"
    ),
    "diagnoses": _schema(
        "diagnosis_id long, encounter_id long, patient_id long, diagnosis_code string,"
        " diagnosis_description string, diagnosis_type string, diagnosis_rank int,"
        " diagnosed_by long, diagnosis_date ts"
    ),
    "procedures": _schema(
        "procedure_id long, encounter_id long, patient_id long, procedure_code string,"
        " description string, procedure_date ts, performing_doctor_id long, department_id long,"
        " status string, notes string"
    ),
    "lab_results": _schema(
        "lab_result_id long, encounter_id long, patient_id long, test_name string, test_code string,"
        " result_value string, result_unit string, normal_range_low double, normal_range_high double,"
        " abnormal_flag string, ordering_doctor_id long, test_date ts, status string"
    ),
    "prescriptions": _schema(
        "prescription_id long, encounter_id long, patient_id long, doctor_id long,"
        " medication_name string, dosage string, frequency string, route string, start_date ts,"
        " end_date ts, refills int, status string, prescription_date ts"
    ),
    "appointments": _schema(
        "appointment_id long, patient_id long, doctor_id long, department_id long,"
        " appointment_date date, appointment_time string, duration_minutes int,"
        " appointment_type string, status string, check_in_time ts, notes string"
    ),
    "billing": _schema(
        "billing_id long, encounter_id long, patient_id long, total_amount money,"
        " insurance_paid money, patient_responsibility money, billing_date ts, due_date ts,"
        " status string, billing_code string, department_id long, service_date ts"
    ),
    "insurance_claims": _schema(
        "claim_id long, billing_id long, patient_id long, insurance_provider string,"
        " claim_amount money, coverage_amount money, claim_date ts, adjudication_date ts,"
        " claim_status string, denial_reason string, claim_type string, submitted_date ts"
    ),
    "payments": _schema(
        "payment_id long, billing_id long, patient_id long, amount money, payment_date ts,"
        " payment_method string, payment_source string, transaction_id string, status string"
    ),
}

HOSPITAL_TABLES = list(HOSPITAL_SCHEMAS)

MORTALITY_COLUMNS = [
    "notes", "state", "state_code", "county", "county_code", "year", "year_code",
    "cause_of_death", "cause_of_death_code", "cause_category", "age_group", "age_group_code",
    "gender", "gender_code", "race", "race_code", "deaths", "population", "crude_rate",
    "age_adjusted_rate",
]
# The export is all text; these become int and double when typed.
MORTALITY_INT_COLUMNS = ["year", "year_code", "age_group_code", "race_code", "deaths", "population"]
MORTALITY_DOUBLE_COLUMNS = ["crude_rate", "age_adjusted_rate"]

MORTALITY_RAW_SCHEMA = StructType([StructField(c, StringType(), True) for c in MORTALITY_COLUMNS])

# Medicare (CMS) claim files. Dates arrive as yyyyMMdd text.
CMS_SCHEMAS: dict[str, StructType] = {
    "beneficiary": _schema(
        "DESYNPUF_ID string, BENE_BIRTH_DT string, BENE_DEATH_DT string, BENE_SEX_IDENT_CD int,"
        " BENE_RACE_CD int, SP_STATE_CODE string, BENE_COUNTY_CD string,"
        " BENE_HI_CVRAGE_TOT_MONS int, BENE_SMI_CVRAGE_TOT_MONS int, BENE_HMO_CVRAGE_TOT_MONS int,"
        " PLAN_CVRG_MOS_NUM int, SP_ALZHDMTA int, SP_CHF int, SP_CHRNKIDN int, SP_CNCR int,"
        " SP_COPD int, SP_DEPRESSN int, SP_DIABETES int, SP_ISCHMCHT int, SP_OSTEOPRS int,"
        " SP_RA_OA int, SP_STRKETIA int, MEDREIMB_IP money, BENRES_IP money, PPPYMT_IP money,"
        " MEDREIMB_OP money, BENRES_OP money, PPPYMT_OP money, MEDREIMB_CAR money,"
        " BENRES_CAR money, PPPYMT_CAR money"
    ),
    "inpatient": _schema(
        "DESYNPUF_ID string, CLM_ID string, SEGMENT int, CLM_FROM_DT string, CLM_THRU_DT string,"
        " PRVDR_NUM string, CLM_PMT_AMT money, NCH_PRMRY_PYR_CLM_PD_AMT money,"
        " AT_PHYSN_NPI string, CLM_ADMSN_DT string, ADMTNG_ICD9_DGNS_CD string,"
        " NCH_BENE_IP_DDCTBL_AMT money, NCH_BENE_PTA_COINSRNC_LBLTY_AM money,"
        " CLM_UTLZTN_DAY_CNT int, NCH_BENE_DSCHRG_DT string, CLM_DRG_CD string"
    ),
    "outpatient": _schema(
        "DESYNPUF_ID string, CLM_ID string, SEGMENT int, CLM_FROM_DT string, CLM_THRU_DT string,"
        " PRVDR_NUM string, CLM_PMT_AMT money, NCH_PRMRY_PYR_CLM_PD_AMT money,"
        " AT_PHYSN_NPI string, NCH_BENE_PTB_DDCTBL_AMT money, NCH_BENE_PTB_COINSRNC_AMT money,"
        " ADMTNG_ICD9_DGNS_CD string"
    ),
    "prescription": _schema(
        "DESYNPUF_ID string, PDE_ID string, SRVC_DT string, PROD_SRVC_ID string,"
        " QTY_DSPNSD_NUM int, DAYS_SUPLY_NUM int, PTNT_PAY_AMT money, TOT_RX_CST_AMT money,"
        " DRUG_NAME string, PRSCRBR_ID string, SRVC_PRVDR_ID string"
    ),
}

# yyyyMMdd columns of each CMS file kind.
CMS_DATE_COLUMNS = {
    "beneficiary": ["BENE_BIRTH_DT", "BENE_DEATH_DT"],
    "inpatient": ["CLM_FROM_DT", "CLM_THRU_DT", "CLM_ADMSN_DT", "NCH_BENE_DSCHRG_DT"],
    "outpatient": ["CLM_FROM_DT", "CLM_THRU_DT"],
    "prescription": ["SRVC_DT"],
}
