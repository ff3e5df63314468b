"""Schemas of the raw tables the jobs read."""

DRUGS = "uniqueid bigint, drugname string, brand string, price double, loaddt date"
PATIENTS = ("patientid bigint, visit int, drugid bigint, dose double, status string, "
            "visit_ts timestamp_ntz, loaded_at timestamp_ntz")
DRUG_CHANGES = ("change_id bigint, op string, uniqueid bigint, drugname string, brand string, "
                "price double, changed_at timestamp_ntz")
CUST_DATA = "id bigint, name string, age int"
TXNS = ("txnid bigint, dt date, cid bigint, amt double, category string, product string, "
        "city string, state string, transtype string")
LANDING_LINES = "file string, line_no int, line string"
POS_EVENTS = "kpartition int, koffset bigint, msg_key string, payload string, kafka_ts timestamp_ntz"

DRUG_COLUMNS = ["uniqueid", "drugname", "brand", "price", "loaddt"]
PATIENT_COLUMNS = ["patientid", "visit", "drugid", "dose", "status", "visit_ts", "loaded_at"]
TXN_COLUMNS = ["txnid", "dt", "cid", "amt", "category", "product", "city", "state", "transtype"]
CUST_COLUMNS = ["id", "name", "age"]
INTEGRATED_COLUMNS = DRUG_COLUMNS + PATIENT_COLUMNS
