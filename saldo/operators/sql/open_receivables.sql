SELECT * FROM open_receivables
