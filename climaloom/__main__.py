from climaloom.cli import main

main()
