"""Declared schemas of the tagged items.

Spark's JSON inference drops members whose only value is an empty map, so items are always read
with a declared schema.  The names below are the source table's attribute names; every value is
wrapped in its type tag (s: string, n: number as digits, m: map, l: list).
"""

from __future__ import annotations

S = "struct<s:string>"
N = "struct<n:string>"

STORAGE = (
    "struct<m:struct<"
    f"retentionPeriodInDays:{N},"
    "storageTypeSpecificAttributes:struct<m:struct<"
    f"DOCUMENT_DOMAIN:{S},CUSTOMER_ID:{S},DOCUMENT_ID:{S},DOCUMENT_CLASS_ID:{S},PRINCIPAL_ID:{S},"
    f"DOCUMENT_VERSION_ID:{S},MIME_TYPE:{S},LEGAccountId:{S},PurchasingGroupId:{S}>>,"
    f"storageType:{S},"
    f"storageDate:{N}>>"
)

TAGS = (
    "struct<m:struct<"
    f"marketplaceId:{S},sellerOfRecordId:{S},invoiceCreationDate:{S},orderId:{S},shipmentId:{S},"
    f"customerId:{S},invoiceNumber:{S},invoiceType:{S},Flavor:{S},documentType:{S},groupIdDomain:{S},"
    f"groupId:{S},invoiceDate:{S},marketplaceTimeZone:{S},itemNames:{S}>>"
)

CONSUMERS = f"struct<l:array<struct<m:struct<domain:{S},id:{S}>>>>"
IDENTIFIERS = f"struct<l:array<struct<m:struct<domain:{S},id:{S},source:{S}>>>>"
WORKFLOW = f"struct<m:struct<clientId:{S},instructionId:{S},objectId:{S},workId:{S}>>"
APPROVAL = f"struct<m:struct<MCM_ID:{S}>>"

# One document of an item's results list.  rawDataStorageDetailsList is only ever an empty list in
# the export, so its element type is unknown (void) until the migration widens it.
DOCUMENT = (
    "struct<m:struct<"
    f"storageAttributes:{STORAGE},"
    f"storageAttributesList:struct<l:array<{STORAGE}>>,"
    f"otherAttributes:{TAGS},"
    "documentExchangeDetailsDO:struct<m:struct<>>,"
    "rawDataStorageDetailsList:struct<l:array<void>>,"
    f"documentConsumers:{CONSUMERS},"
    f"documentIdentifiers:{IDENTIFIERS}>>"
)

ITEM_FIELDS = [
    ("TenantIdTransactionId", S),
    ("useCaseId", S),
    ("version", N),
    ("lastUpdatedDate", N),
    ("state", S),
    ("results", f"struct<l:array<{DOCUMENT}>>"),
    ("workflowId", WORKFLOW),
    ("index1", S),
    ("index2", S),
    ("index3", S),
    ("index4", S),
    ("updateMetadataApprovalMap", APPROVAL),
]

ITEM_DDL = ", ".join(f"{name} {ddl}" for name, ddl in ITEM_FIELDS)
