SELECT encounter_id, sha256(CAST(patient_id AS VARCHAR)) AS patient_key FROM encounters
