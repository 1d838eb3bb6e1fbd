"""Fixed schema of the ad log and the constants that describe it.

The log has 85 positional fields.  Raw lines carry them in exactly this order,
so the order below is part of the ingest format and must not change.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 85 log columns in positional order, with their storage types.
LOG_COLUMNS: list[tuple[str, str]] = [
    ("sessionid", "string"), ("advertisersid", "int"), ("adorderid", "int"),
    ("adcreativeid", "int"), ("adplatformproviderid", "int"), ("sdkversion", "string"),
    ("adplatformkey", "string"), ("putinmodeltype", "int"), ("requestmode", "int"),
    ("adprice", "double"), ("adppprice", "double"), ("requestdate", "string"),
    ("ip", "string"), ("appid", "string"), ("appname", "string"),
    ("uuid", "string"), ("device", "string"), ("client", "int"),
    ("osversion", "string"), ("density", "string"), ("pw", "int"),
    ("ph", "int"), ("long", "string"), ("lat", "string"),
    ("provincename", "string"), ("cityname", "string"), ("ispid", "int"),
    ("ispname", "string"), ("networkmannerid", "int"), ("networkmannername", "string"),
    ("iseffective", "int"), ("isbilling", "int"), ("adspacetype", "int"),
    ("adspacetypename", "string"), ("devicetype", "int"), ("processnode", "int"),
    ("apptype", "int"), ("district", "string"), ("paymode", "int"),
    ("isbid", "int"), ("bidprice", "double"), ("winprice", "double"),
    ("iswin", "int"), ("cur", "string"), ("rate", "double"),
    ("cnywinprice", "double"), ("imei", "string"), ("mac", "string"),
    ("idfa", "string"), ("openudid", "string"), ("androidid", "string"),
    ("rtbprovince", "string"), ("rtbcity", "string"), ("rtbdistrict", "string"),
    ("rtbstreet", "string"), ("storeurl", "string"), ("realip", "string"),
    ("isqualityapp", "int"), ("bidfloor", "double"), ("aw", "int"),
    ("ah", "int"), ("imeimd5", "string"), ("macmd5", "string"),
    ("idfamd5", "string"), ("openudidmd5", "string"), ("androididmd5", "string"),
    ("imeisha1", "string"), ("macsha1", "string"), ("idfasha1", "string"),
    ("openudidsha1", "string"), ("androididsha1", "string"), ("uuidunknow", "string"),
    ("userid", "string"), ("iptype", "int"), ("initbidprice", "double"),
    ("adpayment", "double"), ("agentrate", "double"), ("lomarkrate", "double"),
    ("adxrate", "double"), ("title", "string"), ("keywords", "string"),
    ("tagid", "string"), ("callbackdate", "string"), ("channelid", "string"),
    ("mediatype", "int"),
]

N_LOG_FIELDS = len(LOG_COLUMNS)

_SPARK_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType()}

LOG_SCHEMA = T.StructType(
    [T.StructField(name, _SPARK_TYPES[kind], True) for name, kind in LOG_COLUMNS]
)

# Device-ID columns in priority order, each with the prefix that marks its kind
# in user IDs.  The first non-blank one is a row's primary user ID.
USER_ID_COLUMNS: list[tuple[str, str]] = [
    ("imei", "IM:"), ("mac", "MC:"), ("openudid", "OP:"), ("androidid", "AD:"), ("idfa", "ID:"),
    ("imeimd5", "IMM:"), ("macmd5", "MCM:"), ("openudidmd5", "OPM:"), ("androididmd5", "ADM:"),
    ("idfamd5", "IDM:"),
    ("imeisha1", "IMS:"), ("macsha1", "MCS:"), ("openudidsha1", "OPS:"), ("androididsha1", "ADS:"),
    ("idfasha1", "IDS:"),
]

# Service area for business-area lookups: longitude and latitude bounds, inclusive.
LONGITUDE_BOUNDS = (73.0, 135.0)
LATITUDE_BOUNDS = (3.0, 54.0)

# Report labels for the coded device class and operating system columns.
DEVICE_TYPE_LABELS = {1: "手机", 2: "平板"}
DEVICE_TYPE_OTHER = "其他"
OS_LABELS = {1: "android", 2: "ios", 3: "wp"}
OS_OTHER = "其他"
