"""tessera: fulfilment-business analytics on Spark.

Monthly billing close, FIFO stock ledger, marketplace document normalisation,
survey change capture and snapshot loads, each expressed as DataFrame plans
that handle every client branch in one distributed job.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
