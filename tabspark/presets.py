"""Dataset-specific settings used by the jobs in ``tabspark.plans``.

These are plain data: renames, keyword lists, recode rules, bin edges and
lookup tables.  Operators take them as parameters and know nothing about
any one dataset.
"""

from __future__ import annotations

# ---------------------------------------------------------------- survey

SURVEY_YEARS = list(range(2017, 2024))

# Canonical raw-stage columns after harmonising the yearly sheets.
SURVEY_TEXT_COLUMNS = ["OrgSize", "Country", "Employment", "Gender", "EdLevel", "US_State", "Age",
                       "DevType", "Sexuality", "Ethnicity", "DatabaseWorkedWith", "LanguageWorkedWith",
                       "PlatformWorkedWith", "YearsCodePro"]

# Per survey year: canonical column -> that year's source column.  Columns
# not listed are read under their canonical name when the sheet has them.
SURVEY_RENAMES = {
    2017: {"EdLevel": "FormalEducation", "OrgSize": "CompanySize", "DevType": "DeveloperType",
           "Employment": "EmploymentStatus", "YearsCodePro": "YearsProgram", "AnnualSalary": "Salary",
           "Ethnicity": "Race", "DatabaseWorkedWith": "HaveWorkedDatabase",
           "LanguageWorkedWith": "HaveWorkedLanguage", "PlatformWorkedWith": "HaveWorkedPlatform"},
    2018: {"EdLevel": "FormalEducation", "OrgSize": "CompanySize", "YearsCodePro": "YearsCoding",
           "AnnualSalary": "ConvertedSalary", "Sexuality": "SexualOrientation", "Ethnicity": "RaceEthnicity"},
    2019: {},
    2020: {},
    2021: {"AnnualSalary": "ConvertedCompYearly", "DatabaseWorkedWith": "DatabaseHaveWorkedWith",
           "LanguageWorkedWith": "LanguageHaveWorkedWith", "PlatformWorkedWith": "PlatformHaveWorkedWith"},
}
for _y in (2022, 2023):
    SURVEY_RENAMES[_y] = dict(SURVEY_RENAMES[2021])

# Keyword flags (matched as bounded words, ignoring case), per answer column.
LANGUAGE_KEYWORDS = ["Python", "SQL", "Java", "JavaScript", "Ruby", "PHP", "C++", "Swift", "Scala", "R",
                     "Rust", "Julia"]
DATABASE_KEYWORDS = ["MySQL", "Microsoft SQL Server", "MongoDB", "PostgreSQL", "Oracle", "IBM DB2", "Redis",
                     "SQLite", "MariaDB"]
PLATFORM_KEYWORDS = ["Microsoft Azure", "Google Cloud", "IBM Cloud or Watson", "Kubernetes", "Linux",
                     "Windows"]
TECH_KEYWORDS = [("LanguageWorkedWith", LANGUAGE_KEYWORDS), ("DatabaseWorkedWith", DATABASE_KEYWORDS),
                 ("PlatformWorkedWith", PLATFORM_KEYWORDS)]
# Synonyms for the single 'aws' flag on the platform answers.
AWS_SYNONYMS = ["AWS", "Amazon Web Services"]

# Ordered recode rules: (pattern found anywhere, ignoring case) -> label.
EDUCATION_RULES = [("master", "Masters"), ("associate", "Associates"), ("bachelor", "Bachelors"),
                   ("doctoral", "Doctorate"), ("professional", "Professional"), ("primary", "Primary"),
                   ("secondary", "Secondary"), ("college", "Some College"), ("never", "No Education"),
                   (r"\belse\b", "Something Else")]
EMPLOYMENT_RULES = [("full", "Full-Time"), ("retired", "Retired"), ("part", "Part-Time"),
                    ("independent", "Self-Employed")]
COUNTRY_RULES = [("america", "United States")]
# Exact, case-sensitive replacements of gender answers.
GENDER_EXACT = {"Woman": "Female", "Man": "Male"}

# Coarse groups: ordered (needles found anywhere, ignoring case) -> label.
GENDER_GROUPS = [(["female", "woman"], "Female"), (["male", "man"], "Male")]
GENDER_DEFAULT = "Other"
SEXUALITY_GROUPS = [(["Straight / Heterosexual", "Straight or heterosexual"], "straight"),
                    (["Bisexual", "Gay or Lesbian", "Queer", "Asexual", "Prefer"], "lgbtq")]
ETHNICITY_MAJORITY = ["White", "European"]
# Ethnicity answers that mean "no answer" (compared exactly).
ETHNICITY_NO_ANSWER = ["Prefer not to say", "Or, in your own words:", "I don’t know", "I prefer not to say"]

# Columns the salary cohort leaves out before encoding.
COHORT_DROPPED = ["Gender", "Sexuality", "Ethnicity", "DatabaseWorkedWith", "LanguageWorkedWith",
                  "PlatformWorkedWith", "US_State", "Country", "YearsCodePro", "OrgSize", "Age", "DevType"]
COHORT_COUNTRY = "United States"
COHORT_EXCLUDED_YEARS = [2017, 2019, 2020]

# ---------------------------------------------------------------- pay pages

# Header names of the pay table and the output column each one fills.
PAY_HEADERS = {"State": "State", "Annual Salary": "Annual_Salary", "Monthly Pay": "Monthly_Pay",
               "Weekly Pay": "Weekly_Pay", "Hourly Wage": "Hourly_Wage"}

# Salary tiers: left-closed bins over annual pay.
SALARY_TIER_EDGES = [0, 60000, 80000, 100000, 110000, 120000, 140000, 160000, float("inf")]
SALARY_TIER_LABELS = ["<60K", "60K-80K", "80K-100K", "100K-110K", "110K-120K", "120K-140K", "140K-160K",
                      ">160K"]

# The 50 US states and their postal codes (no District of Columbia, no territories).
STATE_CODES = {
    "Alabama": "AL", "Alaska": "AK", "Arizona": "AZ", "Arkansas": "AR", "California": "CA",
    "Colorado": "CO", "Connecticut": "CT", "Delaware": "DE", "Florida": "FL", "Georgia": "GA",
    "Hawaii": "HI", "Idaho": "ID", "Illinois": "IL", "Indiana": "IN", "Iowa": "IA",
    "Kansas": "KS", "Kentucky": "KY", "Louisiana": "LA", "Maine": "ME", "Maryland": "MD",
    "Massachusetts": "MA", "Michigan": "MI", "Minnesota": "MN", "Mississippi": "MS", "Missouri": "MO",
    "Montana": "MT", "Nebraska": "NE", "Nevada": "NV", "New Hampshire": "NH", "New Jersey": "NJ",
    "New Mexico": "NM", "New York": "NY", "North Carolina": "NC", "North Dakota": "ND", "Ohio": "OH",
    "Oklahoma": "OK", "Oregon": "OR", "Pennsylvania": "PA", "Rhode Island": "RI", "South Carolina": "SC",
    "South Dakota": "SD", "Tennessee": "TN", "Texas": "TX", "Utah": "UT", "Vermont": "VT",
    "Virginia": "VA", "Washington": "WA", "West Virginia": "WV", "Wisconsin": "WI", "Wyoming": "WY",
}

# ---------------------------------------------------------------- titles and models

BASIC_TREE_FEATURES = ["runtimeMinutes", "num_actors", "Action", "Comedy", "Drama", "Documentary", "Romance"]
COMPLEX_TREE_FEATURES = BASIC_TREE_FEATURES + ["experienced_actor_count", "experienced_actors_likert",
                                               "Horror", "Thriller"]

# Random-search grids of the support-vector regressor.
SVR_KERNELS = ["linear", "poly", "rbf", "sigmoid"]
SVR_C = [0.1, 1.0, 10.0, 100.0]
SVR_EPSILON = [0.01, 0.1, 0.5, 1.0]
