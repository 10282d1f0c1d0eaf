"""Declared schemas of the input tables.

Codes are text with significant leading zeros, so nothing is ever inferred:
every reader passes one of these schemas. Columns not listed as another type
are strings.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {"ts": T.TimestampNTZType(), "int": T.IntegerType(), "long": T.LongType()}


def _schema(columns: str, typed: dict[str, str] | None = None) -> T.StructType:
    typed = typed or {}
    return T.StructType(
        [T.StructField(name, _TYPES[typed[name]] if name in typed else T.StringType(), True)
         for name in columns.split()]
    )


PROV_LABELS = _schema(
    """
    ProvCode ProvName RegCode RegName
    """,
    {},
)

EA_CONTROL = _schema(
    """
    EA_CODE_15 ProvCode ApproveStatusSup ApproveDateSup ApproveStatusProv ApproveDateProv
    MuniCode MuniName MunTaoCode MunTaoName SubAdminCode SubAdminName CommuCode CommuName
    EA_No AreaCode VillCode VillName CrtdByCode ADV_EA InternetAr
    """,
    {'ApproveDateSup': 'ts', 'ApproveDateProv': 'ts'},
)

CENSUS_BUILDING = _schema(
    """
    Building_No EA_Code_15 BuildingCode NsoBuilding_No RegCode RegName ProvCode ProvName
    DistCode DistName SubDistCode SubDistName AreaCode AreaName VilCode VilName HouseNumber
    RoomNumber RoadName AlleyWayName AlleyName BuildingName BuildingNumber BuildingType
    BuildingTypeOther Residing HouseholdEnumeration HouseholdEnumerationOther
    HouseholdEnumeration_1 HouseholdEnumeration_2 HouseholdEnumeration_3 HouseholdType
    NumberOfHousehold TotalRoom RoomVacant RoomResidence NewBuilding BuildingStatus
    Respondent ResponseChannel IsBuilding IsActive Note CrtdByCode CrtdByName
    Building_No_Old TotalPopulation TotalMale TotalFemale ApproveStatusSupCode IsMapping
    CrtdDateStart CrtdDateEnd UpdateDateStart UpdateDateEnd AssignDetailId
    """,
    {'IsActive': 'int', 'CrtdDateStart': 'ts', 'CrtdDateEnd': 'ts', 'UpdateDateStart': 'ts', 'UpdateDateEnd': 'ts'},
)

CENSUS_HOUSEHOLD = _schema(
    """
    Household_No Building_No ProvCode ApproveStatusSupCode HouseholdNumber
    HouseholdEnumeration ConstructionMaterial ConstructionMaterialOther TenureResidence
    TenureResidenceOther TenureLand TenureLandOther NumberOfHousueholdMember HouseholdStatus
    IsActive Note CrtdByCode CrtdByName CrtdDateStart CrtdDateEnd UpdateDateStart
    UpdateDateEnd
    """,
    {'IsActive': 'int', 'CrtdDateStart': 'ts', 'CrtdDateEnd': 'ts', 'UpdateDateStart': 'ts', 'UpdateDateEnd': 'ts'},
)

CENSUS_PERSON = _schema(
    """
    Population_No Building_No Household_No ProvCode ApproveStatusSupCode
    HouseholdMemberNumber Title TitleOther FirstName LastName Relationship Sex MonthOfBirth
    YearOfBirth Age_01 NationalityNumeric EducationalAttainment EmploymentStatus
    NameInHouseholdRegister NameInHouseholdRegisterOther DurationOfResidence
    DurationOfResidence_Text MigrationCharecteristics MovedFromProvince MovedFromAbroad
    MigrationReason MigrationReasonOther Gender PopulationStatus IsActive Note Longitude
    CrtdByCode CrtdByName CrtdDateStart CrtdDateEnd UpdateDateStart UpdateDateEnd
    """,
    {'IsActive': 'int', 'CrtdDateStart': 'ts', 'CrtdDateEnd': 'ts', 'UpdateDateStart': 'ts', 'UpdateDateEnd': 'ts'},
)

MASTER_RECORD = _schema(
    """
    IDEN EA_Code_15 Building_No NsoBuilding_No RegCode RegName ProvCode ProvName DistCode
    DistName SubDistCode SubDistName AreaCode AreaName MunTaoCode EA_No VilCode VilName
    HouseNumber RoomNumber RoadName AlleyWayName AlleyName BuildingType Residing
    HouseholdEnumeration Household_No HouseholdMemberNumber Population_No Title FirstName
    LastName Relationship Sex MonthOfBirth YearOfBirth Age_01 NationalityNumeric
    EducationalAttainment EmploymentStatus NameInHouseholdRegister
    NameInHouseholdRegisterOther DurationOfResidence MigrationCharecteristics
    MovedFromProvince MovedFromAbroad MigrationReason Gender Household_CrtdByCode
    Household_CrtdByName Population_CrtdDateStart Population_CrtdDateEnd ApproveStatusProv
    DataSources
    """,
    {'Population_CrtdDateStart': 'ts', 'Population_CrtdDateEnd': 'ts'},
)

ONLINE_RESPONSE = _schema(
    """
    IDEN EA_Code_15 Building_No NsoBuilding_No RegCode ProvCode ProvName DistCode
    SubDistCode AreaCode MunTaoCode VilCode HouseNumber RoomNumber RoadName AlleyWayName
    AlleyName BuildingType Residing Household_No HouseholdMemberNumber Population_No Title
    FirstName LastName Relationship Sex MonthOfBirth YearOfBirth Age_01 NationalityNumeric
    EducationalAttainment EmploymentStatus NameInHouseholdRegister
    NameInHouseholdRegisterOther DurationOfResidence MigrationCharecteristics
    MovedFromProvince MovedFromAbroad MigrationReason Gender FirstName_D LastName_D
    Household_CrtdByName Population_CrtdDateStart Population_CrtdDateEnd DataSources
    """,
    {},
)

HOUSE_REGISTER = _schema(
    """
    HOUSE_ID CC_CODE AA_CODE TT_CODE MM CC_NAME AA_NAME TT_NAME MM_NAME HNO THANON TROK SOI
    EA_Code_15 NsoBuilding_No RCODE_NAME HTYPE_CODE HTYPE_NAME TOTAL_MEMBERS TOTAL_THAI_M
    TOTAL_THAI_FM TOTAL_NONTHAI_M TOTAL_NONTHAI_FM
    """,
    {'HOUSE_ID': 'long', 'CC_CODE': 'long', 'AA_CODE': 'long', 'TT_CODE': 'long', 'MM': 'long', 'HTYPE_CODE': 'int', 'TOTAL_MEMBERS': 'int', 'TOTAL_THAI_M': 'int', 'TOTAL_THAI_FM': 'int', 'TOTAL_NONTHAI_M': 'int', 'TOTAL_NONTHAI_FM': 'int'},
)

SUPP_SURVEY = _schema(
    """
    Population_No Household_No RegCode ProvCode DistCode SubDistCode VilCode HouseNumber
    EA_Code_15 DistName SubDistName HouseholdMemberNumber Title FirstName LastName
    Relationship Sex MonthOfBirth YearOfBirth Age_01 NationalityNumeric
    """,
    {},
)

TABLES = {
    "prov_labels": PROV_LABELS,
    "ea_control": EA_CONTROL,
    "census_building": CENSUS_BUILDING,
    "census_household": CENSUS_HOUSEHOLD,
    "census_person": CENSUS_PERSON,
    "master_record": MASTER_RECORD,
    "online_response": ONLINE_RESPONSE,
    "house_register": HOUSE_REGISTER,
    "supp_survey": SUPP_SURVEY,
}
