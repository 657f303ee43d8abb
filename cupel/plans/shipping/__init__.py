"""Customs manifest pipelines for analysing arrival delays of hazardous material (hazmat) shipments."""
