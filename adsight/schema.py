"""Fixed shapes and code tables of the ad log."""

from __future__ import annotations

from pyspark.sql import types as T

# The 85 positional fields of a log line, in file order, with their types.
# s = string, i = int, d = double.
LOG_FIELDS: list[tuple[str, str]] = [
    ("sessionid", "s"), ("advertisersid", "i"), ("adorderid", "i"), ("adcreativeid", "i"),
    ("adplatformproviderid", "i"), ("sdkversion", "s"), ("adplatformkey", "s"),
    ("putinmodeltype", "i"), ("requestmode", "i"), ("adprice", "d"), ("adppprice", "d"),
    ("requestdate", "s"), ("ip", "s"), ("appid", "s"), ("appname", "s"), ("uuid", "s"),
    ("device", "s"), ("client", "i"), ("osversion", "s"), ("density", "s"), ("pw", "i"),
    ("ph", "i"), ("long", "s"), ("lat", "s"), ("provincename", "s"), ("cityname", "s"),
    ("ispid", "i"), ("ispname", "s"), ("networkmannerid", "i"), ("networkmannername", "s"),
    ("iseffective", "i"), ("isbilling", "i"), ("adspacetype", "i"), ("adspacetypename", "s"),
    ("devicetype", "i"), ("processnode", "i"), ("apptype", "i"), ("district", "s"),
    ("paymode", "i"), ("isbid", "i"), ("bidprice", "d"), ("winprice", "d"), ("iswin", "i"),
    ("cur", "s"), ("rate", "d"), ("cnywinprice", "d"), ("imei", "s"), ("mac", "s"),
    ("idfa", "s"), ("openudid", "s"), ("androidid", "s"), ("rtbprovince", "s"),
    ("rtbcity", "s"), ("rtbdistrict", "s"), ("rtbstreet", "s"), ("storeurl", "s"),
    ("realip", "s"), ("isqualityapp", "i"), ("bidfloor", "d"), ("aw", "i"), ("ah", "i"),
    ("imeimd5", "s"), ("macmd5", "s"), ("idfamd5", "s"), ("openudidmd5", "s"),
    ("androididmd5", "s"), ("imeisha1", "s"), ("macsha1", "s"), ("idfasha1", "s"),
    ("openudidsha1", "s"), ("androididsha1", "s"), ("uuidunknow", "s"), ("userid", "s"),
    ("iptype", "i"), ("initbidprice", "d"), ("adpayment", "d"), ("agentrate", "d"),
    ("lomarkrate", "d"), ("adxrate", "d"), ("title", "s"), ("keywords", "s"), ("tagid", "s"),
    ("callbackdate", "s"), ("channelid", "s"), ("mediatype", "i"),
]

N_LOG_FIELDS = len(LOG_FIELDS)

_SPARK_TYPES = {"s": T.StringType(), "i": T.IntegerType(), "d": T.DoubleType()}

LOG_SCHEMA = T.StructType(
    [T.StructField(name, _SPARK_TYPES[kind], True) for name, kind in LOG_FIELDS]
)

# Device identifiers in priority order with the prefix that labels each one:
# plain ids first, then their md5 digests, then their sha1 digests.
ID_PRIORITY: list[tuple[str, str]] = [
    ("imei", "IM"), ("mac", "MA"), ("openudid", "OD"), ("androidid", "AD"), ("idfa", "IF"),
    ("imeimd5", "IMM"), ("macmd5", "MAM"), ("openudidmd5", "ODM"), ("androididmd5", "ADM"),
    ("idfamd5", "IFM"),
    ("imeisha1", "IMS"), ("macsha1", "MAS"), ("openudidsha1", "ODS"), ("androididsha1", "ADS"),
    ("idfasha1", "IFS"),
]
ID_COLUMNS = [c for c, _ in ID_PRIORITY]

# Placeholder names that stand for "unknown" in text columns.
OTHER = "其他"      # "other"
UNKNOWN = "未知"    # "unknown"

# Device class per devicetype code; anything else is OTHER.
DEVICE_CLASSES = {1: "手机", 2: "平板"}          # phone, tablet
# Operating-system label per client code in the funnel reports; anything else is OTHER.
OS_LABELS = {1: "Android", 2: "IOS", 3: "Wp"}
# Operating-system label per client code in the combined terminal report.
TERMINAL_OS_LABELS = {1: "android", 2: "ios"}

# Country bounding box that gates geo lookups: (min long, max long, min lat, max lat).
CHINA_BOX = (73.0, 135.0, 3.0, 54.0)
