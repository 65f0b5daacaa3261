"""Declared schemas of the inputs and outputs, as Spark DDL strings.

Reading JSON with a declared schema keeps the jobs stable under schema drift:
an absent field becomes NULL instead of failing analysis, and Spark can skip
fields nobody reads.
"""

from __future__ import annotations

# One saved response of the paged postings API; results stay JSON text.
PAGE_DDL = "page INT, page_count INT, results ARRAY<STRING>"

# The fields of one daily posting record that the jobs read.
DAILY_RECORD_DDL = (
    "id BIGINT, publication_date STRING, name STRING, contents STRING, "
    "company STRUCT<name: STRING>, "
    "categories ARRAY<STRUCT<name: STRING>>, "
    "levels ARRAY<STRUCT<name: STRING>>, "
    "locations ARRAY<STRUCT<name: STRING>>"
)

# Columns of the flat daily target, in order.
DAILY_TARGET_COLUMNS = [
    "job_id", "publication_date", "category_name", "company_name",
    "level_name", "location_name", "job_name", "job_description",
]

DAILY_TARGET_DDL = (
    "job_id BIGINT, publication_date TIMESTAMP, category_name STRING, company_name STRING, "
    "level_name STRING, location_name STRING, job_name STRING, job_description STRING"
)

# The part of a historic export record that is read, with the export's own
# field names (extended JSON wrappers such as $date and $numberLong).
HISTORIC_RAW_DDL = (
    "source STRING, text STRING, "
    "position STRUCT<careerLevel: STRING, department: STRING, workType: STRING>, "
    "salary STRUCT<text: STRING, value: STRUCT<`$numberDouble`: STRING>>, "
    "contact STRING, "
    "orgAddress STRUCT<city: STRING>, "
    "orgCompany STRUCT<name: STRING, nameOrg: STRING>, "
    "name STRING, "
    "orgTags STRUCT<CATEGORIES: ARRAY<STRING>, INDUSTRIES: ARRAY<STRING>, JOBNAMES: ARRAY<STRING>, "
    "REQUIREMENTS: ARRAY<STRING>, SKILLS: ARRAY<STRING>>, "
    "dateCreated STRUCT<`$date`: STRUCT<`$numberLong`: STRING>>"
)

# Landing-table columns that come from a record, in order, after renaming
# dateCreated to posted_date.
HISTORIC_LANDING_FIELDS = [
    "source", "text", "position", "salary", "contact", "orgAddress",
    "orgCompany", "name", "orgTags", "posted_date",
]

HISTORIC_TAG_LISTS = ["JOBNAMES", "CATEGORIES", "INDUSTRIES", "REQUIREMENTS", "SKILLS"]

# The declared 23-field export schema: eight text fields and fifteen
# semi-structured JSON fields, all nullable, in declaration order.
HISTORIC_DECLARED_FIELDS = [
    ("_id", "VARIANT"), ("sourceCC", "STRING"), ("source", "STRING"),
    ("idInSource", "STRING"), ("locationID", "VARIANT"), ("companyID", "VARIANT"),
    ("text", "STRING"), ("html", "STRING"), ("json", "VARIANT"),
    ("referenceID", "STRING"), ("position", "VARIANT"), ("contact", "VARIANT"),
    ("salary", "VARIANT"), ("dateExpired", "VARIANT"), ("orgAddress", "VARIANT"),
    ("orgCompany", "VARIANT"), ("name", "STRING"), ("url", "STRING"),
    ("dateScraped", "VARIANT"), ("dateMerged", "VARIANT"), ("dateUploaded", "VARIANT"),
    ("dateCreated", "VARIANT"), ("orgTags", "VARIANT"),
]

HISTORIC_TARGET_COLUMNS = [
    "id", "posted_time_stamp", "company_name", "job_city", "job_name",
    "job_category", "job_industry", "job_requirements", "job_skills",
    "org_name", "career_level", "department", "work_type", "salary_in_text",
    "salary", "job_source", "job_description",
]


def ddl_of(fields: list[tuple[str, str]]) -> str:
    """DDL text for a list of (name, type) pairs, names quoted."""
    return ", ".join(f"`{n}` {t}" for n, t in fields)
