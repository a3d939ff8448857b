"""tradeflow: Spark jobs for US import shipments, their parties, supply-chain
disruptions, keyword catalogs and logged query conversations."""
