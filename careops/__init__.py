"""careops: a PySpark engine for care-delivery and billing data.

The package turns five raw extracts (patients, doctors, appointments,
procedures, bills) and four small catalogs into a twelve-table warehouse,
and answers revenue, payer, scheduling, lab, medication and patient-journey
questions over it. Every job is a function from DataFrames to DataFrames, so
Catalyst plans the whole pipeline and nothing passes through the Spark driver.

Layout:
    functions/  Column expressions: stable hashing, text cleaning, keyword rules
    sources/    Feed and catalog readers, report export and read-back
    operators/  Table-level building blocks: dedup, dense keys, the warehouse stages
    plans/      Composed jobs: warehouse build and publishing, reports, dashboard,
                patient views, encounter intake
    streaming/  Structured Streaming intake and monitoring
"""

DEFAULT_AS_OF = "2026-04-09"
