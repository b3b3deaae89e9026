"""logsieve"""
