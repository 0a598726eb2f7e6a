"""The telecom warehouse: table model, yearly loads, mart and reports."""
