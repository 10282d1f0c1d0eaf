"""Census constants: key lists, answer columns, orders, widths and code tables.

Every job takes these as default parameters, so another census or a changed
rule is a different argument, not a code change.
"""

from __future__ import annotations

# Census year in the Buddhist Era (2568 = 2025 CE) and the month of the count.
CENSUS_YEAR = 2568
CENSUS_MONTH = 4

# Enumeration window, no time zone: start inclusive, end exclusive.
WINDOW_START = "2025-07-01 00:00:00"
WINDOW_END = "2025-10-01 00:00:00"

# Supervisor statuses that count as accepted field work (exact match).
ACCEPTED_SUPERVISOR_STATUS = ("W", "")

# Text marking a household entered by the citizen rather than the enumerator.
CITIZEN_MARKER = "ประชาชน"

# District-name prefix used in the capital, and the capital's province code.
CAPITAL_DISTRICT_PREFIX = "เขต"
CAPITAL_PROVINCE = "10"

# The 19 census answers, in questionnaire order.
QUESTIONS = (
    "Title", "FirstName", "LastName", "Relationship", "Sex", "MonthOfBirth",
    "YearOfBirth", "Age_01", "NationalityNumeric", "EducationalAttainment",
    "EmploymentStatus", "NameInHouseholdRegister", "NameInHouseholdRegisterOther",
    "DurationOfResidence", "MigrationCharecteristics", "MovedFromProvince",
    "MovedFromAbroad", "MigrationReason", "Gender",
)

# Placeholder tokens that mean "no answer" once surrounding white space is removed.
BLANK_TOKENS = ("", "nan", "NaN", "None")

# Household duplicate key: the first member's address and name (16 columns).
DEDUP_KEY = (
    "NsoBuilding_No", "RegCode", "ProvCode", "DistCode", "SubDistCode", "AreaCode",
    "MunTaoCode", "VilCode", "EA_Code_15", "HouseNumber", "RoomNumber", "RoadName",
    "AlleyWayName", "AlleyName", "FirstName", "LastName",
)

# Address part of the duplicate key (used for address clusters).
ADDRESS_KEY = DEDUP_KEY[:14]

# Online person key, matched against the field master (12 columns).
ONLINE_PERSON_KEY = (
    "NsoBuilding_No", "RegCode", "ProvCode", "DistCode", "SubDistCode", "VilCode",
    "EA_Code_15", "BuildingType", "HouseNumber", "RoomNumber", "FirstName", "LastName",
)

# Supplementary-survey household address key (6 columns).
SURVEY_KEY = ("RegCode", "ProvCode", "DistCode", "SubDistCode", "VilCode", "HouseNumber")

# Canonical publishing order of the master (then IDEN to make it total).
OUTPUT_ORDER = (
    "RegCode", "ProvCode", "DistCode", "SubDistCode", "AreaCode", "EA_No", "VilCode",
    "Household_CrtdByName", "Building_No", "Household_No", "HouseholdMemberNumber",
)

# Code widths used when normalising master codes.
MASTER_CODE_WIDTHS = {
    "ProvCode": 2, "DistCode": 2, "SubDistCode": 2, "VilCode": 2,
    "BuildingType": 2, "Residing": 1,
}

# Code widths of the supplementary survey's geography.
SURVEY_CODE_WIDTHS = {"RegCode": 1, "ProvCode": 2, "DistCode": 2, "SubDistCode": 2, "VilCode": 2}

# Building classes for deduplication: normalised BuildingType codes per class;
# every other value, including null and junk, falls in DEFAULT_BUILDING_CLASS.
BUILDING_CLASSES = {
    "02_06": ("02", "03", "04", "05", "06"),
    "08_17": ("08", "09", "10", "11", "12", "13", "14", "15", "16", "17"),
    "19": ("19",),
}
DEFAULT_BUILDING_CLASS = "01_07_18"

# Lineage codes written to DataSources.
SOURCE_FIELD = "1"
SOURCE_CITIZEN = "2"
SOURCE_SURVEY = "4"
SOURCE_REGISTER = "5"

# House-register type names that count as dwellings (exact match; null also counts).
DWELLING_TYPE_NAMES = (
    "บ้าน", "หอพัก", "บ้านพักข้าราชการ", "แพ", "ทาวน์เฮ้าส์", "ห้องแถว", "อาคารชุด",
    "ตึก", "ตึกแถว", "เรือ", "บ้านแฝด", "บ้านแถว", "อาคารอเนกประสงค์", "แฟลต",
    "ค่ายทหาร", "คลังสินค้า-อยู่อาศัย",
)

# Register house type code -> census building type code.
REGISTER_BUILDING_TYPE = {
    1: "01", 28: "01", 39: "02", 45: "02", 18: "03", 22: "03", 21: "04",
    16: "05", 17: "05", 49: "05", 14: "06", 3: "07", 4: "07", 6: "15",
    40: "18", 41: "18", 46: "18",
}

# Register house type code -> census building type label (keyed by register code,
# so code 46 keeps the detached-house label although its type is "other").
REGISTER_BUILDING_LABEL = {
    1: "บ้านเดี่ยว", 28: "บ้านเดี่ยว", 46: "บ้านเดี่ยว",
    39: "ทาวน์เฮาส์/บ้านแฝด/ทาวน์โฮม", 45: "ทาวน์เฮาส์/บ้านแฝด/ทาวน์โฮม",
    18: "คอนโดมิเนียม/แมนชั่น", 22: "คอนโดมิเนียม/แมนชั่น",
    21: "แฟลต/อพาร์ทเมนท์",
    16: "ตึกแถว/ห้องแถว/เรือนแถว", 17: "ตึกแถว/ห้องแถว/เรือนแถว", 49: "ตึกแถว/ห้องแถว/เรือนแถว",
    14: "หอพักทั่วไป",
    3: "เรือ/แพ/รถ", 4: "เรือ/แพ/รถ",
    6: "กรมกองทหารหรือตำรวจ",
    40: "อื่น ๆ (ระบุ….)", 41: "อื่น ๆ (ระบุ….)",
}

# Province code ranges (inclusive) -> region code.
REGION_RANGES = (
    (10, 10, "0"),
    (11, 19, "1"), (70, 77, "1"),
    (80, 86, "2"), (90, 93, "2"),
    (94, 96, "3"),
    (20, 27, "4"),
    (30, 49, "5"),
    (50, 58, "6"), (60, 67, "6"),
)

# Region code -> region name on register rows.
REGION_NAMES = {
    "0": "กรุงเทพมหานคร", "1": "ภาคกลาง", "2": "ภาคใต้", "3": "ภาคใต้ชายแดน", "4": "ภาคตะวันออก",
    "5": "ภาคตะวันออกเฉียงเหนือ", "6": "ภาคเหนือ",
}

# Registration office name fragments -> area code and label. The non-municipal
# rule is tested first, so a name holding both fragments is non-municipal.
AREA_CLASS_RULES = (
    ("อำเภอ", "2", "นอกเขตเทศบาล"),
    ("ท้องถิ่นเทศบาล", "1", "ในเขตเทศบาล"),
)

# Register head-count columns, in category order 1-4, with the sex and
# nationality each category stands for.
REGISTER_COUNT_COLUMNS = ("TOTAL_THAI_M", "TOTAL_THAI_FM", "TOTAL_NONTHAI_M", "TOTAL_NONTHAI_FM")
CATEGORY_SEX = {1: "1", 2: "2", 3: "1", 4: "2"}
CATEGORY_NATIONALITY = {1: "764", 2: "764", 3: "996", 4: "996"}

# Occupancy codes for register dwellings.
OCCUPIED = "11"
VACANT = "13"

# Timestamp formats accepted for online response times (no zone).
RESPONSE_TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss.SSS", "yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy HH:mm")

# Number of scrambled digits after the area code in a master identifier.
ID_DIGITS = 8
# Number of random digits after the geography in a survey identifier.
SURVEY_ID_DIGITS = 16

# Widths of master text columns when rows are conformed for loading.
MASTER_WIDTHS = {
    "IDEN": 23, "EA_Code_15": 15, "Building_No": 50, "NsoBuilding_No": 50, "RegCode": 1,
    "ProvCode": 2, "DistCode": 2, "SubDistCode": 2, "AreaCode": 1, "AreaName": 100,
    "MunTaoCode": 3, "EA_No": 4, "VilCode": 2, "HouseNumber": 50, "RoomNumber": 50,
    "RoadName": 50, "AlleyWayName": 50, "AlleyName": 50, "BuildingType": 2, "Residing": 1,
    "HouseholdEnumeration": 2, "Household_No": 50, "HouseholdMemberNumber": 5,
    "Population_No": 50, "Title": 2, "Relationship": 2, "Sex": 1, "MonthOfBirth": 2,
    "YearOfBirth": 4, "Age_01": 3, "NationalityNumeric": 3, "EducationalAttainment": 2,
    "EmploymentStatus": 1, "NameInHouseholdRegister": 1, "NameInHouseholdRegisterOther": 2,
    "DurationOfResidence": 1, "MigrationCharecteristics": 1, "MovedFromProvince": 2,
    "MovedFromAbroad": 3, "MigrationReason": 1, "Gender": 1, "Household_CrtdByCode": 8,
    "Household_CrtdByName": 100, "ApproveStatusProv": 1, "DataSources": 1,
}
DEFAULT_TEXT_WIDTH = 255
