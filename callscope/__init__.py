"""callscope: contact-centre conversation analytics on Spark.

Every job is a DataFrame transformation: calls are validated, paired,
enriched with phrase and sentiment facts, scored, and rolled up into agent
scorecards; the policy knowledge base is ingested, versioned and searched;
model outputs are evaluated; pipeline logs become latency, cost and alert
metrics.
"""

__version__ = "0.1.0"
